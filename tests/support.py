"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardlight import schemas
from wardlight.queries.sql import load_sql

DATA_KINDS = ("sample", "odd", "empty")

ALL_TABLES = (
    schemas.FEED_FILES,
    schemas.PORT_REPORTS,
    schemas.VULN_REPORTS,
    schemas.SCAN_RESULTS,
    schemas.SESSION_EVENTS,
    *schemas.HISTORY_TABLES,
)

# Synthetic script output that is classified as a high-severity finding.
VULN_SCRIPT_XML = '<script id="x-vuln" output="critical exploit found"/>'

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(3,1)": pa.decimal128(3, 1),
    "array<string>": pa.list_(pa.string()),
}
_ARROW_TYPES[schemas.SCAN_RESULTS.columns["vulnerabilities"]] = pa.list_(
    pa.struct(
        {name: _ARROW_TYPES[dtype] for name, dtype in schemas.FINDING_FIELDS.items()}
    )
)


def at(day: int, hours: float = 0, **offsets: float) -> datetime:
    """Return the UTC timestamp at an offset from the start of a day in March 2025."""
    return datetime(2025, 3, day, tzinfo=timezone.utc) + timedelta(
        hours=hours, **offsets
    )


def scan_xml(*open_ports: int, scripts: str = "") -> str:
    """Build a synthetic Nmap XML report for 10.0.0.1, with ``scripts`` on each open port."""
    content = f'<state state="open"/>{scripts}'
    ports_xml = "".join(
        f'<port portid="{port}">{content}</port>' for port in open_ports
    )
    address = '<address addr="10.0.0.1" addrtype="ipv4"/>'
    return f"<nmaprun><host>{address}<ports>{ports_xml}</ports></host></nmaprun>"


def create_arrow_table(spec: schemas.TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the schema of ``spec``, filling missing columns with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(
    spark: SparkSession, spec: schemas.TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows))


def write_table(
    data_dir: Path | str, spec: schemas.TableSpec, rows: Iterable[Mapping]
) -> None:
    pq.write_table(create_arrow_table(spec, rows), spec.path(data_dir))


def append_data_file(
    data_dir: Path | str, spec: schemas.TableSpec, rows: Iterable[Mapping]
) -> None:
    """Atomically add a Parquet file to a table directory, hiding it until it is fully written."""
    table_dir = Path(spec.path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(spec, rows), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def read_table_rows(data_dir: Path | str, spec: schemas.TableSpec) -> list[dict]:
    return pq.read_table(spec.path(data_dir)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def list_data_files(data_dir: Path | str) -> set[Path]:
    return {path for path in Path(data_dir).rglob("part-*.parquet") if path.is_file()}


def run_sql(query_name: str, data_dir: Path | str) -> pa.Table:
    """Run the named query's SQL in DuckDB against the tables in ``data_dir``."""
    return run_statement(load_sql(query_name), data_dir)


def run_statement(statement: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for spec in ALL_TABLES:
            if Path(spec.path(data_dir)).is_file():
                connection.execute(
                    f"CREATE VIEW {spec.name} AS FROM '{spec.path(data_dir)}'"
                )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that rows match in any order, including duplicate counts and column order.

    Doubles are compared with a tolerance for rounding error.
    """
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert list(got) == list(wanted)
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(value: object) -> tuple:
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (2, tuple(map(_sort_key, value)))
    if value is None:
        return (0,)
    return (1,) if value != value else (2, value)
