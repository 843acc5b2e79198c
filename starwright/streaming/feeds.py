"""Read directories as file streams and publish each micro-batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starwright.sources.scratch import new_scratch_path, scratch_scope
from starwright.sources.store import Publication, open_snapshot, publish
from starwright.sources.tables import EXTRACT_SCHEMAS, read_table, table_path

REPLAY_BATCHES = 3
COMPACTION_INTERVAL_BATCHES = 500

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in a directory, using the declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(feed_dir)


def replay_table(
    spark: SparkSession, extract_dir: str, name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of at least ``batches`` micro-batches, for a backfill.

    Rows are replayed in arrival order: by file modification time, then by row index. A micro-batch
    consists of whole files, so a table with too few files is first split into consecutive chunks.
    """
    df = read_table(spark, extract_dir, name)
    path = table_path(extract_dir, name)
    num_files = len(df.inputFiles())
    if num_files < batches:
        num_files = batches * max(df.rdd.getNumPartitions(), 1)
        path = new_scratch_path(spark)
        _write_ordered_chunks(df, path, batches, num_files // batches)
    return read_feed(spark, path, EXTRACT_SCHEMAS[name], num_files // batches)


def publish_batches(
    stream: DataFrame,
    location: str,
    name: str,
    process_batch: Callable[[Publication, DataFrame], None],
    interval: str | None = None,
    compact_every: int | None = COMPACTION_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch to the tables at ``location``.

    The batch id is committed together with the tables, so a batch replayed after a restart is not
    applied twice. With a trigger ``interval`` such as "1 minute" the query keeps running; without one
    it stops after processing all available data. A running query is the location's only writer, so it
    also compacts the location every ``compact_every`` batches.
    """
    batch_id_key = f"{name}_batch"

    def publish_once(batch_df: DataFrame, batch_id: int) -> None:
        if (
            open_snapshot(batch_df.sparkSession, location).notes.get(batch_id_key)
            == batch_id
        ):
            # Already committed, but stateful operators only save their state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession), publish(
            batch_df.sparkSession, location
        ) as publication:
            process_batch(publication, batch_df)
            if compact_every and (batch_id + 1) % compact_every == 0:
                publication.compact_tables()
            publication.notes[batch_id_key] = batch_id

    writer = stream.writeStream.outputMode("update").foreachBatch(publish_once)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{location}/_streams/{name}")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries first started in this block, unless a provider is configured.

    The number of state partitions comes from the session's shuffle partition count and cannot be changed later.
    """
    if spark.conf.get(_STATE_PROVIDER_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_PROVIDER_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_PROVIDER_SETTING)


def _write_ordered_chunks(
    df: DataFrame, path: str, num_chunks: int, files_per_chunk: int
) -> None:
    """Split a table with few files into equal chunks, written sequentially so modification times preserve order."""
    file_path = F.col("_metadata.file_path")
    file_row_counts = (
        df.groupBy("_metadata.file_modification_time", file_path).count().collect()
    )
    row_offset, total_rows = F.lit(0), 0
    for _, name, row_count in sorted(file_row_counts):
        row_offset = F.when(file_path == name, total_rows).otherwise(row_offset)
        total_rows = total_rows + row_count
    chunk_index = F.floor(
        (row_offset + F.col("_metadata.row_index")) * num_chunks / max(total_rows, 1)
    )
    for index in range(num_chunks):
        df.filter(chunk_index == index).repartition(files_per_chunk).write.mode(
            "append"
        ).parquet(path)
