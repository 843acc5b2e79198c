"""Helpers for running vectorised code on Arrow batches with bounded memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.functions.values import named

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

SLICE_SIZE = 2**20


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting each sequence of columns it yields to ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_and_cast(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                (
                    column.cast(field.type)
                    if isinstance(column, pa.Array)
                    else pa.array(column, field.type)
                )
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(apply_and_cast, schema)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Replace a string or array column with the columns returned by ``func``, one batch slice at a time.

    Other columns pass through unless ``schema`` has a column of the same name. Each task gets its
    own copy of ``func``, so the function can safely maintain a cache.
    """
    added_schema = StructType.fromDDL(schema)
    base_schema = df.drop(column, *added_schema.names).schema

    def map_slices(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, column, slice_size):
            yield [*batch.columns[:-1], *func(batch.columns[-1])]

    return map_batches(
        df.select(*map(named, [*base_schema.names, column])),
        map_slices,
        StructType([*base_schema, *added_schema]),
    )


def cache_on_workers(spark: SparkSession, func: Callable) -> Callable:
    """Broadcast ``func`` and return a wrapper with a constant serialized size.

    Each Python worker deserializes the function once, so its cache is reused across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(func)})

    def wrapper(*args):
        worker_cache = broadcast.value
        if "function" not in worker_cache:
            worker_cache["function"] = cloudpickle.loads(worker_cache["pickled"])
        return worker_cache["function"](*args)

    return wrapper


def slice_batches(
    batches: Batches, column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes or list elements of ``column``."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for start, end in chunk_ranges_by_weight(lengths.fill_null(0).to_numpy(), size):
            yield batch.slice(start, end - start)


def chunk_ranges_by_weight(weights: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each with a total weight below ``size`` excluding its last element."""
    start_offsets = np.cumsum(weights, dtype=np.int64) - weights
    return pairwise(
        [
            *np.flatnonzero(group_start_mask(start_offsets // size)).tolist(),
            len(weights),
        ]
    )


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans multiple batches. Input must be sorted by the integer ``key`` column."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        is_group_start = group_start_mask(keys)
        is_group_start[0] = bool(pending) and pending[-1][key][-1].as_py() != keys[0]
        if is_group_start.any():
            last_group_start = np.flatnonzero(is_group_start)[-1]
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending, batch = [], batch.slice(last_group_start)
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of a string array. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffer(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Build a string array from a UTF-8 buffer and start offsets without copying the data."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_group_start = np.zeros(len(columns[0]), bool)
    is_group_start[:1] = True
    for column in columns:
        is_group_start[1:] |= column[1:] != column[:-1]
    return is_group_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
