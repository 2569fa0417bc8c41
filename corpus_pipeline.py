"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns. Null text is treated as empty, null IDs are handled
like any other ID, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.llm.decontamination import drop_contaminated
from wardlight.llm.packing import pack_pieces
from wardlight.llm.queries import (
    train_toxicity_model,
    read_corpus,
    read_corpus_table,
    token_pieces,
)
from wardlight.llm.secrets import redact_secrets
from wardlight.llm.simhash import drop_near_duplicates
from wardlight.llm.toxicity import drop_toxic
from wardlight.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, leaving the rest of the document unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each token chunk a position in a 2048-token sequence."""
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing to Parquet between stages."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)
