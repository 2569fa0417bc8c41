"""Benchmark decontamination with a positional inverted index, using only DataFrame functions.

The corpus is scanned once into a materialized postings table: term, document and position. Phrase
matches are found by subtracting each term's offset in the phrase from its positions and
intersecting the posting lists. The rarest terms are intersected first, so the long posting lists of
common terms are only probed for the few remaining candidate documents.

No stage collects all postings of a term, or all documents matching a passage, in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wardlight.llm.columns import (
    filter_by_row_keys,
    row_key,
    row_join_condition,
    terms,
    text_or_empty,
)
from wardlight.operators.joins import broadcast_if_small, lookup_join
from wardlight.operators.nested import with_computed
from wardlight.session import materialize

WINDOW_WORDS = 13
# A document is contaminated if benchmark windows cover at least 1 / WORDS_PER_HIT of its words.
WORDS_PER_HIT = 20
# Number of rarest terms per phrase whose posting lists are intersected to generate candidates.
NUM_RAREST_TERMS = 3
# Sentinel term indexed after a document's last word. Real terms are never empty.
END_OF_TEXT = ""
# The join key includes a position block, so a term repeated throughout a document is not a hot key.
BLOCK_POSITIONS = 32


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return distinct ``item_id`` and ``phrase`` pairs, where a phrase is a space-joined n-gram.

    An item shorter than the window yields one phrase, and an item without terms yields none.
    """
    items = with_computed(
        benchmark.select("item_id", "text"), terms=terms(text_or_empty())
    )
    starts = sequence(lit(1), greatest(size("terms") - window_words + 1, lit(1)))
    phrases = transform(
        starts, lambda i: array_join(F.slice("terms", i, window_words), " ")
    )
    windows = items.select("item_id", explode(phrases).alias("phrase"))
    return windows.filter(col("phrase") != "").distinct()


def build_index(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Materialize the postings of ``docs``: ``term``, ``row_key``, ``doc_id`` and ``position``.

    Positions are zero-based. Each input row also gets one ``END_OF_TEXT`` posting, whose position
    is its word count. If ``vocabulary`` (a DataFrame with a ``term`` column) is given, only those
    terms are indexed; otherwise the index supports arbitrary queries.
    """
    terms_with_sentinel = concat(terms(text_or_empty()), array(lit(END_OF_TEXT)))
    keyed_docs = docs.select(row_key().alias("row_key"), "doc_id", "text")
    postings = keyed_docs.select(
        "row_key", "doc_id", posexplode(terms_with_sentinel).alias("position", "term")
    )
    if vocabulary is not None:
        sentinel = docs.sparkSession.range(1).select(lit(END_OF_TEXT))
        index_terms = vocabulary.select("term").union(sentinel).distinct()
        postings = postings.join(broadcast_if_small(index_terms), "term", "left_semi")
    return materialize(postings, "postings")


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all matches in ``index`` for the ``phrase`` column of ``phrases``.

    A phrase matches at ``start`` if its first term is at that position and the rest follow in
    order, with at most ``slop`` intervening words in total. The output columns are ``row_key``,
    ``doc_id``, ``phrase``, ``start``, ``end`` (exclusive, the earliest possible) and ``gaps``, the
    number of intervening words: 0 for an exact match, positive for a proximity match.
    """
    if not 0 <= slop < BLOCK_POSITIONS:
        raise ValueError(f"slop must lie from 0 to {BLOCK_POSITIONS - 1}")
    phrase_lookup = (
        phrases.select("phrase").dropna().filter(col("phrase") != "").distinct()
    )
    phrase_lookup = materialize(
        phrase_lookup.withColumn("phrase_id", monotonically_increasing_id()), "phrases"
    )
    phrase_terms = materialize(_rank_terms_by_rarity(index, phrase_lookup), "probes")
    anchors = materialize(
        _intersect_rarest_postings(index, phrase_terms, slop), "anchors"
    )
    matches = _verify_phrase_matches(index, phrase_terms, anchors, slop)
    matches_with_phrase = matches.join(broadcast_if_small(phrase_lookup), "phrase_id")
    return matches_with_phrase.select(
        "row_key", "doc_id", "phrase", "start", "end", "gaps"
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Report each document's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    The output columns are ``doc_id``; ``n_words``; ``n_hit``, the number of words covered by exact
    matches; ``item_ids``, the sorted ids of items with exact matches; ``near_item_ids``, the items
    that only match within ``slop``; ``contaminated``; and ``row_key``. Items with a null id count
    towards ``n_hit`` but are omitted from the id arrays. Duplicate items count once.

    Null or empty texts have no words and are never flagged. An empty benchmark flags nothing.
    Texts are never truncated. Every input row produces a result, including duplicates and rows
    with a null id. Extra columns are ignored, and empty input produces no rows.
    """
    windows = materialize(build_benchmark_windows(benchmark, window_words), "windows")
    index = build_index(
        docs, windows.select(explode(split("phrase", " ")).alias("term"))
    )
    matches = find_phrases(index, windows, slop).join(
        broadcast_if_small(windows), "phrase"
    )

    is_exact = col("gaps") == 0
    hits = matches.groupBy("row_key", "doc_id").agg(
        _count_covered_positions(
            collect_set(when(is_exact, struct("start", "end")))
        ).alias("n_hit"),
        sort_array(collect_set(when(is_exact, col("item_id")))).alias("exact"),
        sort_array(collect_set("item_id")).alias("close"),
    )
    hits = broadcast_if_small(materialize(hits, "hits"))
    sentinels = index.filter(col("term") == END_OF_TEXT)
    n_words = col("position").cast("long")
    n_hit = coalesce("n_hit", lit(0)).cast("long")
    return sentinels.join(hits, row_join_condition(sentinels, hits), "left").select(
        sentinels["doc_id"],
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        coalesce("exact", array()).alias("item_ids"),
        coalesce(array_except("close", "exact"), array()).alias("near_item_ids"),
        ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= n_words)).alias("contaminated"),
        sentinels["row_key"],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of ``docs`` that ``contamination_report`` flags as contaminated."""
    report = contamination_report(docs, benchmark, window_words)
    contaminated = materialize(
        report.filter("contaminated").select("row_key", "doc_id"), "contaminated"
    )
    return filter_by_row_keys(docs, contaminated, keep=False)


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Explode phrases into terms with their ``offset`` and ``rarity`` rank (1 is the rarest)."""
    term_array = split("phrase", " ")
    phrase_terms = phrases.select(
        "phrase_id",
        size(term_array).alias("length"),
        posexplode(term_array).alias("offset", "term"),
    )
    terms_with_counts = lookup_join(
        phrase_terms, index.groupBy("term").count(), ["term"], "left"
    )
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return terms_with_counts.withColumn(
        "rarity", row_number().over(rarity_window)
    ).drop("count")


def _intersect_rarest_postings(
    index: DataFrame, phrase_terms: DataFrame, slop: int
) -> DataFrame:
    """Generate candidate matches by intersecting the posting lists of each phrase's rarest terms.

    ``anchor`` is the position of the rarest term minus its offset in the phrase, ``anchor_offset``.
    """
    rare_terms = phrase_terms.filter(col("rarity") <= NUM_RAREST_TERMS)
    postings = index.join(
        broadcast_if_small(rare_terms.select("term")), "term", "left_semi"
    )
    postings = materialize(postings.drop("doc_id"), "rare-postings")

    anchor_terms = rare_terms.filter(col("rarity") == 1).drop("rarity")
    anchors = postings.join(broadcast_if_small(anchor_terms), "term").select(
        "row_key",
        "phrase_id",
        (col("position") - col("offset")).alias("anchor"),
        col("offset").alias("anchor_offset"),
    )
    for rank in range(2, NUM_RAREST_TERMS + 1):
        # Phrases with fewer than `rank` terms reuse their last-ranked term.
        rank_terms = rare_terms.filter(col("rarity") == least(lit(rank), col("length")))
        rank_terms = broadcast_if_small(
            rank_terms.select("phrase_id", "term", "offset")
        )
        expected_terms = anchors.join(rank_terms, "phrase_id")
        matched = _join_postings(
            expected_terms,
            postings.join(rank_terms, "term", "left_semi"),
            slop,
            "left_semi",
        )
        anchors = matched.select(anchors.columns)
    return anchors.distinct()


def _verify_phrase_matches(
    index: DataFrame, phrase_terms: DataFrame, anchors: DataFrame, slop: int
) -> DataFrame:
    """Look up all phrase terms at each candidate anchor and keep only complete matches."""
    candidate_postings = index.join(
        broadcast_if_small(anchors.select("row_key").distinct()), "row_key", "left_semi"
    )
    expected_terms = anchors.join(
        broadcast_if_small(phrase_terms.drop("rarity")), "phrase_id"
    )
    candidates = (
        _join_postings(expected_terms, candidate_postings, slop, "inner")
        .groupBy("row_key", "doc_id", "phrase_id", "length", "anchor")
        .agg(sort_array(collect_set(struct("offset", "position"))).alias("places"))
    )
    starts = F.filter("places", lambda posting: posting["offset"] == 0)["position"]
    end = _earliest_end(col("places"), col("start"), col("length"))
    spans = with_computed(candidates.withColumn("start", explode(starts)), end=end)
    return (
        spans.withColumn("gaps", col("end") - col("start") - col("length"))
        .filter(col("gaps") <= slop)
        .groupBy("row_key", "doc_id", "phrase_id", "start")
        .agg(F.min("end").alias("end"), F.min("gaps").alias("gaps"))
    )


def _join_postings(
    expected_terms: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Range join each expected term to its postings within the positions allowed by its anchor.

    Intervening words shift terms before the anchor term to the left and later terms to the right.
    """
    expected_position = col("anchor") + col("offset")
    relative_offset = col("offset") - col("anchor_offset")
    min_position = expected_position - when(relative_offset < 0, slop).otherwise(0)
    max_position = expected_position + when(relative_offset > 0, slop).otherwise(0)

    def get_block_id(position: Column) -> Column:
        return floor(position / BLOCK_POSITIONS)

    block_ids = sequence(
        get_block_id(col("position") - slop), get_block_id(col("position"))
    )
    postings = postings.withColumnsRenamed(
        {"row_key": "posted_key", "term": "posted_term"}
    )
    return expected_terms.join(
        postings.withColumn("block", explode(block_ids)),
        (col("row_key") == col("posted_key"))
        & (col("term") == col("posted_term"))
        & (get_block_id(min_position) == col("block"))
        & col("position").between(min_position, max_position),
        how,
    )


def _earliest_end(postings: Column, start: Column, length: Column) -> Column:
    """Greedily match terms from ``start`` and return the exclusive end, or null if incomplete."""

    def make_state(offset: Column, position: Column) -> Column:
        return struct(offset.alias("offset"), position.alias("position"))

    def advance(acc: Column, posting: Column) -> Column:
        is_match = (posting["offset"] == acc["offset"]) & (
            posting["position"] >= acc["position"]
        )
        return when(
            is_match, make_state(posting["offset"] + 1, posting["position"] + 1)
        ).otherwise(acc)

    def finish(acc: Column) -> Column:
        return when(acc["offset"] == length, acc["position"])

    return aggregate(postings, make_state(lit(0), start), advance, finish)


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def make_state(count: Column, end: Column) -> Column:
        return struct(count.alias("count"), end.alias("end"))

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        return make_state(acc["count"] + end - greatest(acc["end"], span["start"]), end)

    return aggregate(sort_array(spans), make_state(lit(0), lit(0)), merge_span)["count"]
