"""Compare XML-parsing and iterative queries with pure-Python reference implementations."""

from __future__ import annotations

import shutil

import pytest

from tests.brute_force import BruteForce
from tests.support import (
    DATA_KINDS,
    assert_same_rows,
    collect_rows,
    run_sql,
    write_table,
)
from wardlight import schemas
from wardlight.catalog import all_queries
from wardlight.queries.operations import run_all_services

CASES = [
    (name, kind)
    for name in all_queries()
    if hasattr(BruteForce, name)
    for kind in DATA_KINDS
]
CASES += [(name, "untidy") for name in ("port_report_ingest", "vuln_report_ingest")]


# Keep this slow test first so the next test's queries run concurrently with it.
@pytest.mark.usefixtures("results")
def test_end_to_end_pipeline_matches_reference_and_is_idempotent(
    spark, data_dir, warehouse, tmp_path
):
    for spec in (schemas.PORT_REPORTS, schemas.VULN_REPORTS, *schemas.HISTORY_TABLES):
        shutil.copyfile(spec.path(data_dir), spec.path(tmp_path))
    expected_tables = {}

    def write_expected(spec: schemas.TableSpec, rows: list[dict]) -> None:
        expected_tables[spec.name] = rows
        write_table(tmp_path, spec, rows)

    write_expected(
        schemas.VALIDATOR_INFO, run_sql("metadata_ingest", data_dir).to_pylist()
    )
    write_expected(schemas.GOSSIP_PEERS, run_sql("gossip_ingest", data_dir).to_pylist())
    write_expected(
        schemas.VALIDATORS_STATE, run_sql("validators_ingest", data_dir).to_pylist()
    )
    write_expected(schemas.OPEN_PORTS, BruteForce(tmp_path).port_report_ingest())
    write_expected(schemas.FINDINGS, BruteForce(tmp_path).vuln_report_ingest())
    write_expected(
        schemas.SECURITY_SCORES,
        run_sql("score_table_replace_day", tmp_path).to_pylist(),
    )
    names = {
        r["identity_pubkey"]: r["name"]
        for r in run_sql("current_info", tmp_path).to_pylist()
    }
    scores = run_sql("security_score_run", tmp_path).to_pylist()
    expected = [row | {"name": names.get(row["identity_key"])} for row in scores]

    for _ in ("first run", "rerun"):
        assert_same_rows(
            collect_rows(run_all_services(spark, data_dir, warehouse.root)), expected
        )
        for spec in schemas.HISTORY_TABLES:
            assert_same_rows(
                collect_rows(warehouse.read(spec).drop("id")),
                expected_tables[spec.name],
            )


@pytest.mark.parametrize(("name", "kind"), CASES)
def test_query_matches_brute_force(request, results, name, kind):
    expected = getattr(BruteForce(request.getfixturevalue(f"{kind}_dir")), name)()
    assert_same_rows(results[name, kind].result().to_pylist(), expected)
