"""Test the generic operators against reference implementations and under data skew."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    lag,
    lead,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tests.support import at, collect_sorted_tuples
from wardlight.operators import graph, ordered, timelines
from wardlight.operators.joins import (
    BROADCAST_BYTES_SETTING,
    lookup_join,
    prefilter_by_keys,
)
from wardlight.operators.latest import latest_per_key, latest_snapshot
from wardlight.operators.numbering import with_row_number
from wardlight.operators.similarity import pairs_within_one_edit
from wardlight.session import checkpoint


@pytest.fixture
def table(spark):
    def build_df(column_names: str, rows):
        return spark.createDataFrame(
            pa.table(dict(zip(column_names.split(), zip(*rows))))
        )

    return build_df


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame with key 0 in a third of the rows and a null key in a sixth.

    The value column contains long runs of nulls.
    """
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 97 END AS key",
        "id * id AS time",
        "CASE WHEN id % 1000 < 300 AND id % 5 > 0 THEN id % 7 END AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_windows(spark, tiny_slices, keys):
    df = create_skewed_df(spark, 3000)
    value = col("value")
    assert ordered.OrderedGroups(df, keys, ["time"]).is_sliced
    sliced_df = ordered.annotate(
        df,
        keys,
        ["time"],
        before=ordered.previous(value),
        after=ordered.lead(value),
        known=ordered.last_non_null(value),
        total=ordered.running_sum(value),
        number=ordered.row_number(),
    )
    native_exprs = [
        lag(value),
        lead(value),
        F.last(value, True),
        F.sum(value),
        row_number(),
    ]
    window = Window.partitionBy(*keys).orderBy("time")
    expected_df = df.select("*", *[expr.over(window) for expr in native_exprs])
    assert collect_sorted_tuples(sliced_df) == collect_sorted_tuples(expected_df)


def test_skewed_group_is_distributed_across_partitions(spark, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    )
    numbered_df = ordered.annotate(
        create_skewed_df(spark, 900_000), ["key"], ["time"], n=ordered.row_number()
    )
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        count("n").alias("rows")
    )
    assert max(collect_sorted_tuples(partition_counts_df, "rows")) < (900_000 / 10,)


def test_balanced_groups_are_not_sliced(spark):
    df = spark.range(200_000).selectExpr("id % 1000 AS key", "id AS time")
    assert not ordered.OrderedGroups(df, ["key"], ["time"]).is_sliced


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_allows_aqe_skew_handling_between_aggregations(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    df = create_skewed_df(spark, 100_000)
    lookup_df = df.filter("key < 50").groupBy("key").agg(F.max("time").alias("newest"))

    def checksum_by_key(joined_df):
        return joined_df.groupBy("key").agg(bit_xor(xxhash64(*joined_df.columns)))

    result_df = checksum_by_key(lookup_join(df, lookup_df, ["key"], how))
    assert set(result_df.collect()) == set(
        checksum_by_key(df.join(lookup_df, "key", how)).collect()
    )
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(
            spark.range(3), spark.range(3).select(col("id").cast("int")), ["id"]
        )


def test_latest_per_key_and_latest_snapshot(table):
    df = table(
        "key ts turn", [("a", 1, 9), ("a", 2, 1), ("a", 2, 2), ("a", 2, 2), ("b", 1, 1)]
    )
    assert collect_sorted_tuples(latest_per_key(df, ["key"], ["ts", "turn"])) == [
        ("a", 2, 2),
        ("b", 1, 1),
    ]
    assert collect_sorted_tuples(latest_snapshot(df, ["key"]), "turn") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]
    assert collect_sorted_tuples(
        latest_snapshot(df, ["key"], ["ts", "turn"]), "turn"
    ) == [(1,), (2,), (2,)]


def test_as_of_join_uses_latest_value_at_or_before_timestamp_even_if_null(
    table, tiny_slices
):
    rng = random.Random(1)
    history = {
        (rng.choice("aab"), rng.randint(5, 90)): rng.choice([None, 1, 2])
        for _ in range(70)
    }
    rows = [
        (rng.choice("aabc"), rng.randint(0, 99), rng.randint(0, 3)) for _ in range(300)
    ]

    def get_state_as_of(key, ts):
        return history.get(
            max((k for k in history if k[0] == key and k[1] <= ts), default=None)
        )

    history_df = table(
        "key ts state", [(*key, state) for key, state in history.items()]
    )
    joined_df = timelines.as_of_join(table("key ts own", rows), history_df, ["key"])
    assert collect_sorted_tuples(joined_df) == [
        (*row, get_state_as_of(*row[:2])) for row in sorted(rows)
    ]


def test_periods_merge_up_to_max_gap_inclusive(table):
    periods = [
        ("a", at(1), at(3), 9),
        ("a", at(1, 12), at(1, 12), 1),
        ("a", at(3, 6), at(3, 6), 1),
        ("a", at(3, 12, microseconds=1), at(3, 13), 2),
    ]
    df = table("key first_seen last_seen sightings", periods)
    merged_df = timelines.merge_periods(df, ["key"], timedelta(hours=6))
    assert collect_sorted_tuples(merged_df) == [("a", at(1), at(3, 6), 11), periods[-1]]


@pytest.mark.parametrize("block_rows", [2, 1000])
def test_pairs_within_one_edit_match_brute_force(table, block_rows):
    words = [
        "".join(letters) for size in range(5) for letters in product("a🦉", repeat=size)
    ]
    rows = list(
        enumerate(words + ["aaa"] * 9 + ["b" * 3000, "b" * 1500 + "c" + "b" * 1500])
    )

    def is_within_one_edit(first: str, second: str) -> bool:
        short, long = sorted([first, second], key=len)
        if len(short) == len(long):
            return sum(a != b for a, b in zip(short, long)) <= 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    pairs_df = pairs_within_one_edit(table("id text", rows), "id", "text", block_rows)
    assert collect_sorted_tuples(pairs_df, "id_a", "id_b", "distance") == [
        (a, b, int(first != second))
        for (a, first), (b, second) in combinations(rows, 2)
        if is_within_one_edit(first, second)
    ]


def test_connected_components_handles_long_chain_skewed_link_and_isolated_nodes(table):
    chain = [
        (f"chain{node:03}", f"link{node + end}")
        for node in range(300)
        for end in (0, 1)
    ]
    clique = [(f"crowd{node:04}", "gateway") for node in range(3000)]
    isolated = [
        ("loner1", None),
        ("loner2", None),
        ("loner3", "own"),
        ("loner3", "own"),
    ]
    components_df = graph.connected_components(
        table("node link", chain + clique + isolated)
    )
    assert collect_sorted_tuples(components_df) == sorted(
        {(node, "chain000", 300) for node, _ in chain}
        | {(node, "crowd0000", 3000) for node, _ in clique}
        | {(node, node, 1) for node, _ in isolated}
    )


def test_nearest_sources_traverses_full_chain_and_breaks_ties_by_smallest_source(table):
    last = 2 * (graph.STEPS_PER_PLAN + 1)
    chain = [(node, f"link{node + end}") for node in range(last + 1) for end in (0, 1)]
    sources_df = table("node", [(0,), (last,), (last,), (777,)])
    result_df = graph.nearest_sources(
        table("node link", [*chain, (500, "elsewhere")]), sources_df
    )
    expected = [
        (node, *min((node, 0), (last - node, last))) for node in range(last + 1)
    ]
    assert collect_sorted_tuples(result_df, "node", "hops", "source") == [
        *expected,
        (777, 0, 777),
    ]


def test_nearest_sources_checkpoints_only_the_frontier_per_hop(table, monkeypatch):
    row_counts = []

    def checkpoint_and_count(df):
        checkpointed_df = checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(graph, "checkpoint", checkpoint_and_count)
    chain = [(node, f"link{node + end}") for node in range(4) for end in (0, 1)]
    clique = [(node, "elsewhere") for node in range(100, 600)]
    result_df = graph.nearest_sources(
        table("node link", chain + clique), table("node", [(0,)])
    )
    assert result_df.count() == 4 and row_counts[3:] == [1, 1] * 3 + [0, 0]


def test_rows_are_numbered_in_order_across_partitions(spark):
    df = spark.range(5000, numPartitions=7).selectExpr("id", "id % 3 = 0 AS hot")
    numbered_df = with_row_number(df, ["hot", desc("id")], "number")
    expected_ids = sorted(range(5000), key=lambda n: (n % 3 == 0, -n))
    assert collect_sorted_tuples(numbered_df, "number", "id") == list(
        enumerate(expected_ids)
    )
    assert len(numbered_df.inputFiles()) > 1


@pytest.mark.parametrize(("length", "rows_left"), [(10, 1), (5000, 2)])
def test_prefilter_applies_only_when_keys_fit_broadcast_threshold(
    table, settings, length, rows_left
):
    settings({BROADCAST_BYTES_SETTING: "1000"})
    df = table("key", [("k" * length,), ("other",)])
    assert (
        prefilter_by_keys(df, df.filter("key != 'other'"), ["key"]).count() == rows_left
    )
