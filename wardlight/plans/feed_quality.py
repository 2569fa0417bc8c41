"""Data quality reports on rejected feed data and inconsistencies within feed files.

Every report takes the output of ``validate_feed_files``. Duplicate files are counted once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    map_entries,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from wardlight.functions.display import or_unknown
from wardlight.functions.arrays import or_empty
from wardlight.functions.numbers import (
    STAKE_TOTAL_TYPE,
    real_number,
    sum_stake,
    parse_exact_integer,
)
from wardlight.functions.times import utc_day
from wardlight.operators.joins import lookup_join
from wardlight.operators.nested import with_computed
from wardlight.session import checkpoint
from wardlight.sources import feeds

NUMERIC_STATE_COLUMNS = (
    "commission",
    "skip_rate",
    "activated_stake",
    "credits",
    "last_vote",
    "root_slot",
    "epoch_credits",
)


def file_verdicts(screened: DataFrame) -> DataFrame:
    """Return one row per file with its size and validation result, excluding its contents."""
    return screened.drop("body", "document").distinct()


def last_accepted_files(screened: DataFrame) -> DataFrame:
    """Return the latest accepted file per collector and feed, and the number rejected since."""
    source_keys = ["collector_id", "feed"]
    files_df = checkpoint(file_verdicts(screened))
    sort_key = struct("fetched_at", "file_id")
    last_accepted = col("good")
    accepted_df = files_df.filter(col("verdict") == feeds.ACCEPTED)
    last_accepted_df = accepted_df.groupBy(*source_keys).agg(
        F.max(sort_key).alias("good")
    )
    return (
        lookup_join(files_df, last_accepted_df, source_keys, "left")
        .groupBy(
            *source_keys,
            last_accepted["file_id"].alias("good_file_id"),
            last_accepted["fetched_at"].alias("good_fetched_at"),
        )
        .agg(
            count_if(last_accepted.isNull() | (sort_key > last_accepted)).alias(
                "rejected_since"
            ),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def skipped_entries(screened: DataFrame) -> DataFrame:
    """Return the entries in accepted files that cannot be loaded, with the reason for each."""
    return feeds.validate_feed_entries(screened).dropna(subset="reason").distinct()


def numeric_field_audit(screened: DataFrame) -> DataFrame:
    """Count missing, unparseable, zero and nonzero values per day and numeric validator column."""

    def classify_value(column: str) -> Column:
        raw_value = feeds.get_state_text(col("entry"), column)
        is_zero = feeds.get_state_value(col("entry"), column) == 0
        return struct(
            lit(column).alias("column_name"),
            raw_value.isNull().alias("is_absent"),
            is_zero.alias("is_zero"),
        )

    entries_df = (
        feeds.extract_validator_entries(screened)
        .select(
            "file_id",
            "entry_no",
            utc_day("fetched_at").alias("day"),
            array(*map(classify_value, NUMERIC_STATE_COLUMNS)).alias("kinds"),
        )
        .distinct()
    )
    is_absent = col("is_absent")
    is_zero = col("is_zero")
    return (
        entries_df.select("day", inline("kinds"))
        .groupBy("day", "column_name")
        .agg(
            count_if(is_absent).alias("absent"),
            count_if(~is_absent & is_zero.isNull()).alias("unreadable"),
            count_if(is_zero).alias("zeros"),
            count_if(~is_zero).alias("nonzeros"),
        )
    )


def stated_totals_check(screened: DataFrame) -> DataFrame:
    """Reconcile each validator file's stated totals with those computed from its entries."""

    def sum_entries(
        entries: Column, get_value: Callable[[Column], Column], sql_type: str
    ) -> Column:
        zero = lit(0).cast(sql_type)
        return aggregate(
            entries, zero, lambda acc, entry: acc + coalesce(get_value(entry), zero)
        )

    entries, root = col("entries"), col("root")
    delinquent = F.filter(entries, lambda entry: entry["is_delinquent"])
    entries_with_skip_rate = F.filter(
        entries, lambda entry: entry["skip_rate"].isNotNull()
    )
    skip_rate_sum = sum_entries(
        entries_with_skip_rate, lambda entry: entry["skip_rate"], "double"
    )
    totals_df = _with_entries(
        screened, "activated_stake", "is_delinquent", "skip_rate"
    ).select(
        "file_id",
        size(entries).cast("bigint").alias("entries"),
        sum_entries(entries, _stake, STAKE_TOTAL_TYPE).alias("entry_stake"),
        parse_exact_integer(root["totalActiveStake"], STAKE_TOTAL_TYPE).alias(
            "stated_stake"
        ),
        sum_entries(delinquent, _stake, STAKE_TOTAL_TYPE).alias(
            "entry_delinquent_stake"
        ),
        parse_exact_integer(root["totalDelinquentStake"], STAKE_TOTAL_TYPE).alias(
            "stated_delinquent_stake"
        ),
        try_divide(skip_rate_sum, size(entries_with_skip_rate)).alias(
            "entry_skip_rate"
        ),
        real_number(root["averageSkipRate"]).alias("stated_skip_rate"),
    )
    return totals_df.distinct().withColumn(
        "stake_agrees",
        col("entry_stake").eqNullSafe(col("stated_stake"))
        & col("entry_delinquent_stake").eqNullSafe(col("stated_delinquent_stake")),
    )


def stated_versions_check(screened: DataFrame) -> DataFrame:
    """Return the versions for which a validator file's stated breakdown differs from its entries."""

    def build_record(
        version: Column, is_stated: bool, validator_count: Column, stake: Column
    ) -> Column:
        return struct(
            version.alias("version"),
            lit(is_stated).alias("is_stated"),
            validator_count.cast("bigint").alias("validators"),
            stake.cast(STAKE_TOTAL_TYPE).alias("stake"),
        )

    def entry_to_record(entry: Column) -> Column:
        return build_record(or_unknown(entry["version"]), False, lit(1), _stake(entry))

    def breakdown_to_record(map_entry: Column) -> Column:
        def sum_statuses(suffix: str, sql_type: str) -> Column:
            current, delinquent = (
                coalesce(
                    parse_exact_integer(map_entry["value"][status + suffix], sql_type),
                    lit(0),
                )
                for status in ("current", "delinquent")
            )
            return current + delinquent

        validator_count = sum_statuses("Validators", "bigint")
        stake = sum_statuses("ActiveStake", STAKE_TOTAL_TYPE)
        return build_record(map_entry["key"], True, validator_count, stake)

    breakdown = or_empty(map_entries("root.stakeByVersion"))
    records = concat(
        transform("entries", entry_to_record), transform(breakdown, breakdown_to_record)
    )
    source_filters = {"entry": ~col("is_stated"), "stated": col("is_stated")}
    return (
        _with_entries(screened, "version", "activated_stake")
        .select("file_id", posexplode(records).alias("claim_no", "claim"))
        .select("file_id", "claim_no", "claim.*")
        .distinct()
        .groupBy("file_id", "version")
        .agg(
            *[
                F.sum(when(condition, col("validators")).otherwise(0)).alias(
                    f"{source}_validators"
                )
                for source, condition in source_filters.items()
            ],
            *[
                sum_stake(when(condition, col("stake"))).alias(f"{source}_stake")
                for source, condition in source_filters.items()
            ],
        )
        .filter("entry_validators != stated_validators OR entry_stake != stated_stake")
    )


def duplicate_metadata_choices(screened: DataFrame) -> DataFrame:
    """Report which entry the loader keeps for each duplicated identity in a metadata file."""
    entries_df = (
        feeds.extract_metadata_entries(screened)
        .select("file_id", "identity_pubkey", "entry_no", "completeness")
        .distinct()
    )
    first_most_complete = max_by("entry_no", struct("completeness", -col("entry_no")))
    last_most_complete = max_by("entry_no", struct("completeness", "entry_no"))
    return (
        entries_df.groupBy("file_id", "identity_pubkey")
        .agg(
            count("*").cast("int").alias("entries"),
            first_most_complete.alias("chosen_entry_no"),
            F.max("completeness").alias("best_completeness"),
            F.min("completeness").alias("worst_completeness"),
            (first_most_complete != last_most_complete).alias("tied"),
        )
        .filter(col("entries") > 1)
    )


def _stake(entry: Column) -> Column:
    return entry["activated_stake"]


def _with_entries(screened: DataFrame, *columns: str) -> DataFrame:
    """Return validator files with an ``entries`` array of each non-null entry's parsed ``columns``."""
    non_null_entries = F.filter("root.validators", lambda entry: entry.isNotNull())
    parsed_entries = transform(
        non_null_entries,
        lambda entry: struct(
            *[feeds.get_state_value(entry, name).alias(name) for name in columns]
        ),
    )
    return with_computed(
        feeds.extract_validator_documents(screened), entries=parsed_entries
    )
