"""Extract recurring message templates from script outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from wardlight.functions import script_rules
from wardlight.functions.arrays import or_empty
from wardlight.functions.text import mentions
from wardlight.operators.joins import broadcast_if_small, lookup_join
from wardlight.operators.nested import with_computed
from wardlight.session import checkpoint

# (pattern, placeholder) pairs for values that vary between messages regardless of context.
MASKS = (
    (script_rules.CVE_ID_PATTERN, "<cve>"),
    (r"\b\d{1,3}(?:\.\d{1,3}){3}\b", "<ip>"),
    (r"\d++(?:\.\d++)*+", "<n>"),
    (r"(?U)[\s&&[^\n]]++", " "),
    (r"(<cve>|<ip>|<n>)(?:,? \1)++", "$1"),
)
WILDCARD = "<*>"

# A word position is a parameter if at least this many lines differ only at that position.
MIN_VARIANTS = 3

_KNOWN_PHRASES = (
    script_rules.ERROR_PHRASES
    + script_rules.ALL_CLEAR_PHRASES
    + script_rules.NEGATIVE_PHRASES
    + script_rules.POSITIVE_PHRASES
)


def extract_output_templates(
    scripts: DataFrame, min_variants: int = MIN_VARIANTS
) -> DataFrame:
    """Return one row per line template, counting how the keyword rules classified its outputs.

    ``errors`` counts outputs filtered as noise, and ``findings`` counts those kept. ``unlisted``
    counts outputs that match no known phrase and were classified by length alone. A high
    ``unlisted`` count indicates a gap in the phrase lists.
    """
    output = col("script_output")
    lines = array_distinct(
        transform(split(_mask_parameters(output), "\n"), lambda line: trim(line))
    )
    classified = scripts.select(
        "report_id",
        "script_no",
        "script_id",
        script_rules.is_script_error(output).alias("is_error"),
        script_rules.is_finding(col("script_id"), output).alias("is_finding"),
        (~mentions(output, _KNOWN_PHRASES)).alias("is_unlisted"),
        array_remove(lines, "").alias("lines"),
    )
    occurrences = checkpoint(
        classified.withColumn("line", explode("lines")).drop("lines")
    )
    templates = checkpoint(
        extract_line_templates(occurrences.select("line").distinct(), min_variants)
    )
    # Without the hint, Spark would broadcast occurrences based on the compressed reports' size.
    matched = lookup_join(
        occurrences.hint("merge"), broadcast_if_small(templates), ["line"]
    )
    counts = (
        matched.drop("line")
        .distinct()
        .groupBy("template")
        .agg(
            count("*").alias("outputs"),
            count_distinct("script_id").alias("scripts"),
            count_if("is_error").alias("errors"),
            count_if("is_finding").alias("findings"),
            count_if("is_unlisted").alias("unlisted"),
        )
    )
    # min() on strings requires a sort, so compute it over the distinct lines only.
    examples = templates.groupBy("template").agg(F.min("line").alias("example"))
    return counts.join(examples.hint("merge"), "template")


def extract_line_templates(
    lines: DataFrame, min_variants: int = MIN_VARIANTS
) -> DataFrame:
    """Map each distinct ``line`` to a ``template`` with its parameters replaced by wildcards.

    A word's context is the rest of its line. The context hash is the line hash XOR the word hash,
    which keeps the cost linear in line length.
    """
    words = split("line", " ")
    hashed = with_computed(
        lines, hashes=transform(words, lambda word, pos: xxhash64(pos, word))
    )
    line_hash = aggregate(
        "hashes", lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    hashed = checkpoint(hashed.withColumn("line_hash", line_hash))

    # Never wildcard a line's only literal word: placeholders alone cannot distinguish templates.
    literal_words = array_except(words, lit([placeholder for _, placeholder in MASKS]))
    positions = (
        hashed.filter(size(literal_words) > 1)
        .select("line_hash", posexplode("hashes").alias("at", "hash"))
        .select(
            "line_hash", "at", col("line_hash").bitwiseXOR(col("hash")).alias("context")
        )
    )
    parameter_contexts = (
        positions.groupBy("context").count().filter(col("count") >= min_variants)
    )
    parameters = (
        lookup_join(positions, parameter_contexts, ["context"], "left_semi")
        .groupBy("line_hash")
        .agg(collect_list("at").alias("parameters"))
    )

    def apply_wildcard(word: Column, pos: Column) -> Column:
        return when(
            array_contains(or_empty(col("parameters")), pos), WILDCARD
        ).otherwise(word)

    template = array_join(transform(words, apply_wildcard), " ")
    return hashed.join(parameters, "line_hash", "left").select(
        "line", template.alias("template")
    )


def _mask_parameters(text: Column) -> Column:
    for pattern, placeholder in MASKS:
        text = regexp_replace(text, pattern, placeholder)
    return text
