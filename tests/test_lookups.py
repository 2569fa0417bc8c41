"""Tests for parameterized queries with non-default arguments."""

from __future__ import annotations

import pytest

from tests.support import at, create_df, collect_rows, collect_sorted_tuples
from wardlight import schemas
from wardlight.plans import metadata
from wardlight.queries import validators

NAMES = ["a_b", "axb", "AB", "50%", "a\\b", "Été", "ete", None]


@pytest.mark.parametrize(
    ("pattern", "matches"),
    [
        ("A_b", ["a_b", "axb", "a\\b"]),
        ("a\\_b", ["a_b"]),
        ("a%b", ["a_b", "axb", "AB", "a\\b"]),
        ("\\%", ["50%"]),
        ("\\x", ["axb"]),
        ("\\\\", ["a\\b"]),
        ("a\\", ["a\\b"]),
        ("éTÉ", ["Été"]),
        ("", NAMES[:-1]),
    ],
)
def test_search_patterns(spark, pattern, matches):
    rows = [
        {"identity_pubkey": str(n), "name": name, "ts": at(1)}
        for n, name in enumerate(NAMES)
    ]
    result_df = metadata.search_names(
        create_df(spark, schemas.VALIDATOR_INFO, rows), pattern
    )
    assert [row["name"] for row in collect_rows(result_df)] == matches


def test_pagination_has_no_duplicates_or_gaps(spark, odd_dir):
    rows = [
        row
        for page in (1, 2, 3)
        for row in collect_rows(
            validators.validator_list_page(spark, odd_dir, "version", False, 5, page)
        )
    ]
    targets = collect_sorted_tuples(
        validators.scan_targets(spark, odd_dir), "identity_key"
    )
    assert sorted((row["identity_key"],) for row in rows) == targets
    assert [row["list_position"] for row in rows] == list(range(1, len(targets) + 1))
    assert {row["total_rows"] for row in rows} == {len(targets)}
    sort_keys = [
        (row["version"] is None, row["version"] or "", row["identity_key"])
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "options", [{"sort_by": "nothing"}, {"page": 0}, {"page_size": 0}]
)
def test_pagination_rejects_invalid_options(spark, odd_dir, options):
    with pytest.raises(ValueError):
        validators.validator_list_page(spark, odd_dir, **options)


def test_validator_details_filters_by_identity(spark, odd_dir):
    all_rows = collect_rows(validators.validator_details(spark, odd_dir))
    filtered_rows = collect_rows(
        validators.validator_details(spark, odd_dir, identity="a")
    )
    assert (
        filtered_rows == [row for row in all_rows if row["identity_key"] == "a"] != []
    )
