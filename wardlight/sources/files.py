"""Readers for raw collector and scanner output, with one document per file.

``path`` is a file, directory or glob. A document's timestamp is its file's modification time.
Its ID is derived from the file path and that timestamp, so rereading it yields the same row. Spark
skips empty files and files whose names begin with a dot or an underscore.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
    try_url_decode,
    when,
    xxhash64,
)

from wardlight.functions.times import timestamp_literal
from wardlight.schemas import FEED_FILES
from wardlight.sources.feeds import METADATA
from wardlight.sources.tables import STRICT_READ_OPTIONS, read_documents

_PATH_PATTERN = r"(?s)\A(.*)/([^/]*?)(?:\.([^./]*))?\z"
_HYPHENATED_IPV6_PATTERN = r"\A\p{XDigit}*+(-[\p{XDigit}.]*+){2,}\z"


def read_feed(
    spark: SparkSession, data_dir: str, feed: str, path: str | None = None
) -> DataFrame:
    """Read a feed service's input from the JSON files at ``path``, or else from ``feed_files``.

    Publishing metadata is optional for validators, so only that feed tolerates a nonexistent path.
    """
    if path is None:
        return read_documents(spark, data_dir, FEED_FILES)
    try:
        return read_feed_files(spark, path, feed)
    except AnalysisException as error:
        if feed == METADATA and error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], FEED_FILES.ddl)
        raise


def read_feed_files(
    spark: SparkSession, path: str, feed: str, collector_id: int = 0
) -> DataFrame:
    """Read one feed's JSON documents as rows with the ``feed_files`` schema."""
    return _read_whole_files(spark, path).select(
        xxhash64("path", "modified_at").alias("file_id"),
        lit(collector_id).cast("bigint").alias("collector_id"),
        lit(feed).alias("feed"),
        col("modified_at").alias("fetched_at"),
        col("text").alias("body"),
    )


def read_report_files(
    spark: SparkSession, path: str, scanned_at: datetime | None = None
) -> DataFrame:
    """Read scanner files named ``<address>.<format>`` with their ``text``, one directory per run.

    Hadoop paths cannot contain colons, so IPv6 addresses are hyphenated or percent-encoded.
    If given, ``scanned_at`` overrides the file modification times.
    """
    directory, stem, extension = (
        regexp_extract("path", _PATH_PATTERN, i) for i in (1, 2, 3)
    )
    ipv6_address = when(stem.rlike(_HYPHENATED_IPV6_PATTERN), translate(stem, "-", ":"))
    return _read_whole_files(spark, path).select(
        "path",
        directory.alias("folder"),
        coalesce(ipv6_address, try_url_decode(stem), stem).alias("ip_address"),
        extension.alias("format"),
        (timestamp_literal(scanned_at) if scanned_at else col("modified_at")).alias(
            "scanned_at"
        ),
        "text",
    )


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        **STRICT_READ_OPTIONS, recursiveFileLookup="true"
    )
    return reader.load(path).select(
        "path",
        col("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("text"),
    )
