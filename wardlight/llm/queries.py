"""Queries that run each corpus operator with production settings against a data directory.

The directory contains Parquet tables: ``documents`` and, for some queries, ``benchmark`` or
``labels``. Results are flat, with checksums instead of long lists, for easy storage and comparison.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from wardlight.llm import quality_classifier, toxicity
from wardlight.llm.columns import in_fold, text_or_empty
from wardlight.llm.decontamination import contamination_report
from wardlight.llm.language import fit_language_model, identify_languages
from wardlight.llm.licenses import scan_licenses
from wardlight.llm.packing import pack_pieces
from wardlight.llm.quality_rules import BASE_RULES, COUNTS, apply_quality_rules
from wardlight.llm.secrets import KNOWN_SECRET_PATTERNS, find_secrets
from wardlight.llm.sharding import assign_shards
from wardlight.llm.simhash import near_duplicate_groups
from wardlight.llm.tokenization import tokenize_into_pieces
from wardlight.sources.tables import STRICT_READ_OPTIONS
from wardlight.storage import Location

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 8
PROXIMITY_SLOP = 2

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 1024 * 1024

# (remainder, modulus) pairs that select the documents held out from training.
LABEL_HOLD_OUT = (1, 3)
LANGUAGE_HOLD_OUT = (0, 5)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table ``name`` from ``data_dir``."""
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(
        _table_path(data_dir, name)
    )


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to split across all cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = Location(spark, _table_path(data_dir, "documents")).size()
    return (
        docs.repartition(num_cores)
        if size_bytes < num_cores * MIN_SPLIT_BYTES
        else docs
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    return toxicity.fit_toxicity(*_read_training_tables(spark, data_dir))


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces for 2048-token sequences, with token ids and their checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(docs, tokenizer_path).withColumn(
        "ids_crc32", crc32("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, in words and items, and a contamination flag."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    report = contamination_report(
        read_corpus(spark, data_dir), benchmark, slop=PROXIMITY_SLOP
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        _array_size("near_item_ids").alias("n_near_items"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by known pattern and list all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    findings = find_secrets(read_corpus(spark, data_dir)).withColumnRenamed(
        "spans", "found"
    )
    return findings.select(
        "doc_id",
        *[
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in KNOWN_SECRET_PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*KNOWN_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("found").alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions and its mention and template labels."""

    def format_labels(findings: Column) -> Column:
        return array_join(sort_array(array_distinct(findings["label"])), ",")

    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size("mentions").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels(col("mentions")).alias("base_labels"),
        format_labels(concat("mentions", "matches")).alias("labels"),
        "score",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    return near_duplicate_groups(read_corpus(spark, data_dir)).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component_size",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, pass/fail flags and failed rules."""
    base_rules = lit([rule.name for rule in BASE_RULES])
    return apply_quality_rules(read_corpus(spark, data_dir)).select(
        "doc_id",
        *COUNTS,
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized documents into 2048-token sequences and return each piece's placement."""
    return pack_pieces(
        token_pieces(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards, co-locating duplicates."""
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    docs = read_corpus_table(spark, data_dir, "documents")
    return assign_shards(docs, shards=SHARDS, carry=[checksum]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and passage count."""
    scored = toxicity.score_toxicity(
        read_corpus(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        *_prediction_columns(toxicity.REJECT_THRESHOLD),
        _array_size("passages").alias("n_passages"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected fraction of good text, predicted label and bad line count."""
    model = quality_classifier.fit_quality_model(
        *_read_training_tables(spark, data_dir)
    )
    return quality_classifier.score_quality(read_corpus(spark, data_dir), model).select(
        *_prediction_columns(quality_classifier.MIN_QUALITY_SCORE),
        "n_lines",
        _array_size("bad_lines").alias("n_bad_lines"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language and its probability."""
    held_out = in_fold(*LANGUAGE_HOLD_OUT)
    model = fit_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(read_corpus(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "agreement"
    )


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read_training_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*LABEL_HOLD_OUT)
    )
    return read_corpus_table(spark, data_dir, "documents"), labels


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", in_fold(*LABEL_HOLD_OUT).alias("held_out"), "score", predicted]


def _array_size(items: Column | str) -> Column:
    return size(items).cast("long")
