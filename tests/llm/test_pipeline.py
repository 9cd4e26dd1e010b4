"""End-to-end tests for the corpus pipeline, with one injected test case per stage."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import to_tuples
from tests.llm.corpus import (
    make_arrow_table,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tillflow.llm.__main__ import main
from tillflow.llm.records import read_records
from tillflow.llm.tables import BENCHMARK, DOCUMENTS
from tillflow.session import overriding

BENCHMARK_ITEM = generate_text(1000, words=30)
CLEAN_DOCS = [
    (
        doc_id,
        generate_text(doc_id, 700),
        "aa",
        "hot" if doc_id % 4 else f"small {doc_id % 3}",
    )
    for doc_id in range(80)
]
INJECTED_DOCS = [
    (100, "καλημέρα σε όλο τον κόσμο", None, "web"),
    (101, replace_words(CLEAN_DOCS[0][1], 5, 0), "aa", "web"),
    (102, CLEAN_DOCS[4][1], "aa", "web"),
    (103, f"{generate_text(103)} {replace_words(BENCHMARK_ITEM, 2, 0)}", "aa", "web"),
]


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        make_arrow_table(BENCHMARK, [(1, BENCHMARK_ITEM)]),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(make_arrow_table(DOCUMENTS, []), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    rows = CLEAN_DOCS + INJECTED_DOCS + make_edge_case_rows()[:9]
    docs, ids_by_stage = documents(spark, rows), [[row[0] for row in rows]]
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        with overriding(
            spark,
            {"spark.sql.files.maxRecordsPerFile": "7" if name == "source_mix" else "0"},
        ):
            stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(pq.read_table(tmp_path / name)["doc_id"].to_pylist())

    dropped_ids = [
        set(before) - set(after)
        for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert (
        dropped_ids[:3] == [{100, 901, 902, 903, 904}, {101, 102}, {103}]
        and ids_by_stage[2].count(906) == 1
    )
    assert dropped_ids[3] and all(
        CLEAN_DOCS[doc_id][3] == "hot" for doc_id in dropped_ids[3]
    )
    assert [row.doc_id for row in docs.orderBy("start").collect()] == ids_by_stage[4]


@pytest.mark.parametrize(
    "name, dropped",
    [("language_id", 4), ("near_dedup", 3), ("decontamination", 0), ("source_mix", 0)],
)
def test_single_stage_filters_edge_case_rows_without_modifying_them(
    spark, data_dir, name, dropped
):
    docs = documents(spark, make_edge_case_rows()[:9])
    output_counts = Counter(
        to_tuples(dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir))
    )
    assert (
        output_counts <= Counter(to_tuples(docs))
        and output_counts.total() == 9 - dropped
    )


def test_final_stage_writes_one_record_per_edge_case_row(spark, data_dir):
    records_df = corpus_pipeline.write_token_records(
        spark, documents(spark, make_edge_case_rows()), data_dir
    )
    assert [row.doc_id for row in records_df.collect()] == [
        row[0] for row in make_edge_case_rows()
    ]


def test_empty_corpus_produces_no_records(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_cli_runs_a_single_operator(spark, data_dir, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENTS, INJECTED_DOCS), tmp_path / "documents.parquet"
    )
    for name in ("benchmark_leaks", "token_records"):
        main([name, "--data", data_dir, "--output", f"{data_dir}/{name}"])
    assert (
        spark.read.parquet(f"{data_dir}/benchmark_leaks")
        .filter("contaminated")
        .first()
        .doc_id
        == 103
    )
    assert read_records(spark, f"{data_dir}/token_records").count() == len(
        INJECTED_DOCS
    )
