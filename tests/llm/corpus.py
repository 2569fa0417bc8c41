"""Helpers for small test corpora. All words, toxic terms and credentials are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
FUNCTION_WORDS = "the of and to in that with".split()

# Covers null and blank text, non-ASCII whitespace and letters, duplicate rows/IDs, and a null ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\x0b\x0c "),
    (9004, "One"),
    (9005, "two WORDS"),
    (9006, "ÉCOLE école İ ſ K\u00a0joined\u2003too 😀 a\x00b\x1fc\x7fd\x85e"),
    (9007, "the same row twice over"),
    (9007, "the same row twice over"),
    (9008, "one text under an id"),
    (9008, "another text under that id"),
    (None, "a text without an id"),
    (-5, "x" * 70_000),
]

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    row_key listed_key listed_id term position score found spans fingerprint group size shard slot
    length offset row old new count label ids sequence_id kept n_words bin item rank first
""".split()


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra columns."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), **extra_columns)


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given columns and at most three partitions."""
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns))
    ).coalesce(3)


def kept_rows(
    spark: SparkSession,
    rows: Iterable[tuple],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> list[tuple]:
    """Return the rows that pass a filter.

    Also assert that the filter does not shuffle, preserves all columns and handles empty input.
    """
    conflicting_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
    docs = create_docs_df(
        spark,
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows],
        **conflicting_columns,
    )
    filtered_df = filter_fn(docs)
    actual = filtered_df.collect()
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert filtered_df.dtypes == docs.dtypes and all(
        list(row[2:]) == CONFLICTING_COLUMN_NAMES for row in actual
    )
    assert filter_fn(create_docs_df(spark, [])).collect() == []
    return [row[:2] for row in actual]


def generate_words(
    chance: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list:
    """Generate ``count`` synthetic words, about a third of which are function words."""
    return [
        (
            chance.choice(FUNCTION_WORDS)
            if chance.random() < 0.33
            else "".join(chance.choices(syllables, k=chance.randint(2, 3)))
        )
        for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    """Generate ``count`` words of synthetic text with one sentence per line."""
    words = generate_words(chance, count)
    return "\n".join(
        " ".join(words[i : i + 14]).capitalize() + "." for i in range(0, count, 14)
    )


def reference_terms(text: str | None) -> list[str]:
    """Tokenize text into ASCII-lowercased terms (regex reference implementation)."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace (regex reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def normalize_rows(rows: Iterable) -> list[str]:
    """Normalize rows for order-independent comparison, including rows with nulls or lists."""
    return sorted(repr(tuple(row)) for row in rows)
