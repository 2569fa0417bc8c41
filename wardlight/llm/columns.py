"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from wardlight.operators.joins import broadcast_if_small

# Matches a term in lowercased text: a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Matches a word delimited by ASCII whitespace, including any attached punctuation.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def terms(text: Column) -> Column:
    """Tokenize ``text`` into terms, lowercasing ASCII letters only."""
    # On pure ASCII, lower() is equivalent to translate() and many times faster.
    lowered = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowered, lit(TERM_PATTERN), 0)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold``; false if null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % n_folds == fold, lit(False))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows with duplicate or null ids. Never null."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def row_join_condition(left: DataFrame, right: DataFrame) -> Column:
    """Build a join condition on ``row_key`` and a null-safe comparison of ``doc_id``."""
    return (left["row_key"] == right["row_key"]) & left["doc_id"].eqNullSafe(
        right["doc_id"]
    )


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop the rows of ``docs`` whose ``row_key`` and ``doc_id`` appear in ``keys``.

    ``keys`` should be materialized. If it is small enough to broadcast, ``docs`` is not shuffled.
    """
    keys = broadcast_if_small(
        keys.select("row_key", "doc_id").toDF("listed_key", "listed_id")
    )
    condition = (row_key() == keys["listed_key"]) & docs["doc_id"].eqNullSafe(
        keys["listed_id"]
    )
    return docs.join(keys, condition, "left_semi" if keep else "left_anti")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a binary ``label`` for a hash-based sample of ids.

    Null ids and labels are ignored. Conflicting labels for an id resolve to 1, and multiple texts
    to the lexicographic maximum. ``max_documents`` caps the number of ids and bounds the broadcast.
    """
    sampled_labels = (
        labels.select(
            "doc_id", (col(label_col).cast("int") != 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
