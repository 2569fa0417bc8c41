"""Exact and fuzzy string matching by edit distance, without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    concat,
    count,
    explode,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from wardlight.operators.joins import lookup_join
from wardlight.session import checkpoint, get_shuffle_partitions

# Approximate maximum number of rows on each side of a block in the signature self-join.
BLOCK_ROWS = 1000


def pairs_within_one_edit(
    df: DataFrame, key_col: str, text_col: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each unique pair of rows whose ``text_col`` differs by at most one code point.

    The result has the columns of both rows, suffixed ``_a`` and ``_b``, and their edit
    ``distance``. ``key_col`` must be unique; the ``_a`` row has the smaller key.

    Candidates are joined on signatures: strings with one wildcard that either replaces a code
    point or is inserted between two. Two strings share a signature if and only if they are at
    most one edit apart, so the join only pairs rows that belong in the result.
    """
    df = checkpoint(df)
    wildcard_pos = col("_signature.gap")
    text_counts_df = df.groupBy(text_col).agg(count("*").alias("_copies"))
    signatures_df = text_counts_df.repartition(
        get_shuffle_partitions(df.sparkSession)
    ).withColumn("_signature", explode(_signatures(col(text_col))))
    # Exact duplicates share every signature, so match them only on the last one.
    has_duplicates = bool_or((col("_copies") > 1) & (wildcard_pos > length(text_col)))
    shared_signatures_df = (
        signatures_df.groupBy("_signature")
        .agg(
            ((count("*") > 1) | has_duplicates).alias("_is_shared"),
            F.sum("_copies").alias("_rows"),
        )
        .filter("_is_shared")
        .select(
            "_signature", ceil(col("_rows") / block_rows).cast("int").alias("_blocks")
        )
    )
    matched_df = lookup_join(
        signatures_df.drop("_copies"), shared_signatures_df, ["_signature"]
    )
    pairs_df = _self_join_in_blocks(
        checkpoint(lookup_join(df, matched_df, [text_col])), key_col
    )

    # Distinct strings can also share several signatures; keep the match at their first difference.
    text_a = col(f"{text_col}_a")
    text_b = col(f"{text_col}_b")
    one = lit(1)
    differs_at_wildcard = text_a.substr(wildcard_pos, one) != text_b.substr(
        wildcard_pos, one
    )
    is_canonical = when(text_a == text_b, wildcard_pos > length(text_a)).otherwise(
        differs_at_wildcard
    )
    # levenshtein returns -1 above the one-edit threshold, which only happens on a hash collision.
    distance = when(text_a == text_b, 0).otherwise(levenshtein(text_a, text_b, 1))
    output_columns = [f"{name}_{side}" for side in "ab" for name in df.columns]
    return pairs_df.filter(is_canonical & (distance >= 0)).select(
        *output_columns, distance.alias("distance")
    )


def _signatures(text: Column) -> Column:
    """Return each 1-based wildcard position with a hash of the text before and after it."""

    def build_signature(pos: Column, skip_chars: int) -> Column:
        context_hash = xxhash64(left(text, pos - 1), substr(text, pos + skip_chars))
        return struct(context_hash.alias("rest"), pos.alias("gap"))

    positions = sequence(lit(1), length(text) + 1)
    substitutions = transform(
        F.slice(positions, 1, length(text)), lambda pos: build_signature(pos, 1)
    )
    insertions = transform(positions, lambda pos: build_signature(pos, 0))
    return concat(substitutions, insertions)


def _self_join_in_blocks(df: DataFrame, key_col: str) -> DataFrame:
    """Self-join on signature, salting skewed signatures with one join key per pair of blocks.

    The partition count is set explicitly because Spark would derive it from the input size,
    which is far smaller than the output.
    """
    join_keys = ["_signature", "_block_a", "_block_b"]
    block_id = pmod(F.hash(key_col), col("_blocks"))
    all_block_ids = explode(sequence(lit(0), col("_blocks") - 1))
    columns = [name for name in df.columns if name not in ("_signature", "_blocks")]

    def build_side(suffix: str, other_suffix: str) -> DataFrame:
        salted_df = df.select(
            "_signature",
            block_id.alias(f"_block_{suffix}"),
            all_block_ids.alias(f"_block_{other_suffix}"),
            *[col(name).alias(f"{name}_{suffix}") for name in columns],
        )
        return salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys
        )

    return (
        build_side("a", "b")
        .join(build_side("b", "a"), join_keys)
        .filter(col(f"{key_col}_a") < col(f"{key_col}_b"))
    )
