"""End-to-end tests for the corpus queries and pipeline on sample, edge-case and empty datasets."""

from __future__ import annotations

import hashlib
import random
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    normalize_rows,
    prose,
)
from wardlight.llm import queries, queries_sql
from wardlight.session import materialize

PREDICTION_SCHEMA = "held_out boolean, score double, predicted int"
LEADING_COLUMNS = {
    queries.benchmark_contamination: "n_words bigint, n_hit bigint, n_items bigint, "
    "items_sha256 string, contaminated boolean",
    queries.secret_spans: "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
    "spans string",
    queries.license_labels: "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double",
    queries.simhash_components: "fingerprint string, component_id bigint",
    queries.quality_rule_verdicts: "n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.packed_sequences: "piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
    queries.toxicity_scores: PREDICTION_SCHEMA,
    queries.quality_scores: PREDICTION_SCHEMA,
    queries.byte_balanced_shards: "size bigint, text_crc32 bigint, law string, shard int, "
    "slot bigint, grown_shard int",
    queries.language_predictions: "held_out boolean, lang_pred string, score double",
}
MODEL_CASES = [
    (queries.toxicity_scores, "predicted", "labels", "toxic", (1, 3)),
    (queries.quality_scores, "predicted", "labels", "quality", (1, 3)),
    (queries.language_predictions, "lang_pred", "documents", "lang", (0, 5)),
]
SQL_BY_QUERY = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_OVERLAP_SQL,
    queries.secret_spans: queries_sql.KNOWN_SECRETS_SQL,
    queries.license_labels: queries_sql.LICENSE_MENTIONS_SQL,
    queries.quality_rule_verdicts: queries_sql.QUALITY_COUNTS_SQL,
}

TOXIC = range(0, 200, 5)
COPY = 200
CONTAMINATED = 201
LEAKING = 202
LICENSED = 203
# Fake credential used only for testing.
SAMPLE_SECRET = 'token = "00000000001111111111"'


def write_corpus_tables(
    output_dir: Path, rows: list[tuple], benchmark_items: list[tuple]
) -> str:
    def write(table_name: str, records: list[tuple], **types: pa.DataType) -> None:
        columns = {**types, **dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())}
        row_dicts = [
            dict(zip(columns, [*record, *CONFLICTING_COLUMN_NAMES]))
            for record in records
        ]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, pa.schema(columns)),
            output_dir / f"{table_name}.parquet",
        )

    documents = [(doc_id, text, "en" if text else None) for doc_id, text in rows]
    labels = [
        (doc_id, 1 if text else None, int(doc_id in TOXIC)) for doc_id, text in rows
    ]
    write("documents", documents, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    write("labels", labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32())
    write("benchmark", benchmark_items, item_id=pa.int64(), text=pa.string())
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [prose(rng, 100) for _ in range(LICENSED + 1)]
    for doc_id in TOXIC:
        texts[doc_id] = texts[doc_id].replace(".", " snarg.", 4)
    texts[COPY] = texts[1].upper()
    texts[LEAKING] = f"{SAMPLE_SECRET} {texts[LEAKING]}"
    texts[LICENSED] += " Released under the MIT License."
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def folders(tmp_path_factory, odd_rows, sample_dir, untidy_dir) -> dict[str, str]:
    words = odd_rows[CONTAMINATED][1].split()
    benchmark_items = [
        (9, " ".join(words[:20])),
        (10, " ".join(words[10:30])),
        (None, None),
    ]
    return {
        "odd": write_corpus_tables(
            tmp_path_factory.mktemp("odd"), odd_rows, benchmark_items
        ),
        "empty": write_corpus_tables(tmp_path_factory.mktemp("empty"), [], []),
        "sample": sample_dir,
        "untidy": untidy_dir,
    }


@pytest.fixture(scope="module")
def outputs(spark, folders):
    """Run the queries concurrently and yield (dtypes, rows) futures keyed by (query, dataset)."""

    def run_query(query, dataset: str):
        result_df = query(spark, folders[dataset])
        return result_df.dtypes, result_df.collect()

    cases = [
        (query, dataset) for dataset in ("odd", "empty") for query in LEADING_COLUMNS
    ]
    cases += [
        (corpus_pipeline.run, "empty"),
        *[(query, "sample") for query, *_ in MODEL_CASES],
    ]
    cases += [
        (query, dataset) for dataset in ("sample", "untidy") for query in SQL_BY_QUERY
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_schema_and_doc_ids_on_edge_case_and_empty_input(outputs, odd_rows, query):
    dtypes, rows = outputs[query, "odd"].result()
    assert ", ".join(map(" ".join, dtypes)).startswith(
        f"doc_id bigint, {LEADING_COLUMNS[query]}"
    )
    doc_rows = [row for row in rows if row.asDict().get("piece", 0) == 0]
    assert normalize_rows(row[:1] for row in doc_rows) == normalize_rows(
        row[:1] for row in odd_rows
    )
    assert outputs[query, "empty"].result() == (dtypes, [])


@pytest.mark.parametrize("folder", ["sample", "untidy", "odd"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_exact_columns_match_reference_sql(outputs, folders, query, folder):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folders[folder]}/{table_name}.parquet'"
            )
        expected = connection.sql(SQL_BY_QUERY[query])
        _, rows = outputs[query, folder].result()
        actual = [[row[column] for column in expected.columns] for row in rows]
        assert normalize_rows(actual) == normalize_rows(expected.fetchall())


def test_known_documents_have_expected_counts_and_digests(outputs):
    def get_result(query, doc_id: int) -> tuple:
        return next(
            row[1:] for row in outputs[query, "odd"].result()[1] if row.doc_id == doc_id
        )

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    spans = "assign:0:29,hex:9:29"
    expected_contamination = 100, 30, 2, sha256("10,9"), True, 0
    assert (
        get_result(queries.benchmark_contamination, CONTAMINATED)
        == expected_contamination
    )
    assert get_result(queries.benchmark_contamination, 9001) == (
        0,
        0,
        0,
        sha256(""),
        False,
        0,
    )
    assert get_result(queries.secret_spans, LEAKING) == (1, 0, 1, sha256(spans), spans)
    assert get_result(queries.secret_spans, 9001) == (0, 0, 0, sha256(""), "")
    assert get_result(queries.license_labels, LICENSED)[:-1] == (
        105,
        1,
        103,
        103,
        "mit",
        "mit",
    )
    assert get_result(queries.license_labels, 9001) == (0, 0, None, None, "", "", 0)
    assert get_result(queries.quality_rule_verdicts, 9001)[:7] == (
        0,
        0,
        0,
        0,
        0,
        True,
        False,
    )
    assert get_result(queries.byte_balanced_shards, 9004)[:3] == (
        4,
        zlib.crc32(b"One"),
        "bytes",
    )
    assert get_result(queries.packed_sequences, 9001)[:4] == (
        0,
        0,
        1,
        zlib.crc32(bytes(4)),
    )


@pytest.mark.parametrize("query, predicted, table, truth, fold", MODEL_CASES)
def test_models_meet_accuracy_threshold_on_held_out_samples(
    outputs, sample_dir, query, predicted, table, truth, fold
):
    ground_truth = pq.read_table(f"{sample_dir}/{table}.parquet").to_pydict()
    labels = dict(zip(ground_truth["doc_id"], ground_truth[truth]))
    _, rows = outputs[query, "sample"].result()
    remainder, divisor = fold
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % divisor == remainder
        )
        assert 0 <= row.score <= 1
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    is_correct = [row[predicted] == labels[row.doc_id] for row in eval_rows]
    assert sum(is_correct) >= 0.96 * len(is_correct) > 0


def test_quality_rules_prune_columns_and_avoid_shuffles_and_python_udfs(
    spark, sample_dir
):
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    plan = (
        queries.apply_quality_rules(docs_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_each_stage_filters_or_redacts_only_expected_documents(
    spark, folders, odd_rows, outputs
):
    docs_df = queries.read_corpus_table(spark, folders["odd"], "documents")
    input_dtypes, expected = docs_df.dtypes, list(odd_rows)
    dropped_ids_by_stage = {
        "toxicity": TOXIC,
        "near_duplicates": [COPY, 9002, 9003, 9007],
    }
    dropped_ids_by_stage |= {"decontamination": [CONTAMINATED], "secrets": []}
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folders["odd"]), stage_name)
        for doc_id in dropped_ids_by_stage[stage_name]:
            expected.remove(next(row for row in expected if row[0] == doc_id))
        if stage_name == "secrets":
            redacted = 'token = "[REDACTED]"'
            expected = [
                (i, text and text.replace(SAMPLE_SECRET, redacted))
                for i, text in expected
            ]
        assert docs_df.dtypes == input_dtypes
        assert normalize_rows(docs_df.drop("lang").collect()) == normalize_rows(
            (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
        )

    first_pieces_df = corpus_pipeline.pack_sequences(
        spark, docs_df, folders["odd"]
    ).filter("piece = 0")
    assert normalize_rows(first_pieces_df.select("doc_id").collect()) == normalize_rows(
        row[:1] for row in expected
    )
    assert outputs[corpus_pipeline.run, "empty"].result() == (
        first_pieces_df.dtypes,
        [],
    )
