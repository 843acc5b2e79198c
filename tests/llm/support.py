"""Small test corpora and helpers. All text, credentials and personal data in these tests are synthetic."""

import random

import pyarrow.parquet as pq

from starwright.operators.sizing import local_table
from tests.support import sort_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "text_hash ids pii secrets kept n_words host spans start shingle anchor component bucket counts".split()

_SYLLABLES = "ba be cho da del é fen gu ha il ko lin mü nor pe ros sa ti ul zo".split()


def prose(seed, words=80):
    """Generate deterministic random text that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text, seed, edit_count):
    """Return the text with ``edit_count`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = prose(rng.random(), 1) + "x"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One",
    "two words",
    "ÉCOLE İstanbul ΟΔΟΣ é ́x 中文 😀   a  b\x85 \x1c \x00 it's I'LL 2024",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "line\nline\n \n \nline\r\nother\n",
    "ha " * 400,
    "ha " * 300 + "ho",
    "z" * 3000,
    "😀 token=abcdefgh é a@b.example 10.0.0.1 " + prose(1),
    prose(1),
    prose(1).upper(),
    replace_random_words(prose(1), 1, 1),
    prose(2, 20_000),
    prose(3, 30) + " " + prose(2, 200),
]
UNIQUE_ROWS = list(zip([-(2**63), -5, 2**63 - 1, *range(3, 900, 7)], EDGE_CASE_TEXTS))

# Includes a duplicate row, a duplicate id with different text, and null ids.
EDGE_CASE_ROWS = [
    *UNIQUE_ROWS,
    (950, prose(4)),
    (950, prose(4)),
    (950, prose(2, 90)),
    (None, prose(4)),
    (None, None),
]


def documents(spark, rows, add_conflicting_columns=True):
    """Build a multi-partition documents DataFrame from (doc_id, text) rows, with conflicting columns by default."""
    full_rows = [
        (*row, "en" if n % 4 else None, f"site{n % 2}" if n % 3 else None, None)
        for n, row in enumerate(rows)
    ]
    df = local_table(spark, full_rows, DOCUMENT_SCHEMA).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in CONFLICTING_COLUMNS
            if add_conflicting_columns
        ),
    )


def write_corpus(spark, directory, rows, benchmark_items=()):
    """Write documents and benchmark items to a corpus directory and return its path."""
    documents(spark, rows).write.parquet(f"{directory}/documents.parquet")
    local_table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def read_rows(directory, table_name, *columns):
    table = pq.read_table(f"{directory}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_leading_columns_equal(df, expected):
    """Assert that the DataFrame's leading columns match the expected rows, ignoring row order."""
    expected = sort_rows(expected)
    assert (
        sort_rows(row[: len(expected[0]) if expected else None] for row in df.collect())
        == expected
    )
