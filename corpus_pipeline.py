"""Convert a folder of raw documents into tokenized training records in five stages.

Each stage consumes the output of the previous one. All but the last return a subset of their input rows with every
column unchanged, and empty input gives empty output. Run with ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.languages import filter_by_language_score, train_prototypes
from tillflow.llm.mixing import compute_balanced_quotas, select_mixed_documents
from tillflow.llm.near_duplicates import drop_near_duplicates
from tillflow.llm.records import stored_order, write_and_verify_records
from tillflow.llm.tables import BENCHMARK, DOCUMENTS, read_corpus_table
from tillflow.session import build_session
from tillflow.sources.scratch import materialize, temporary_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language prototypes on the labelled documents and drop documents that match none of them.

    Texts that are null, empty or have no letters are dropped. A null or incorrect ``lang`` does not cause a row to
    be dropped, and duplicate rows get the same result.
    """
    return filter_by_language_score(docs, train_prototypes(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows, identical texts and near-duplicates, keeping the lowest id in each cluster.

    Null ids sort last. Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, BENCHMARK))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources until 90% of the text remains, and interleave all sources evenly.

    Rows are returned in mix order. A null source is treated as a separate source, a null or empty text counts as
    one character, and duplicate rows are positioned independently.
    """
    quotas = compute_balanced_quotas(docs)
    return select_mixed_documents(docs, quotas, sum(quotas.values()))


def write_token_records(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write one token record per row in mix order, and return each record's position, checksum and ``folder``.

    A null or empty text is encoded as only the end token id. Null document ids stay null.
    """
    return write_and_verify_records(docs, stored_order())


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("token_records", write_token_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, DOCUMENTS)
    with temporary_folder(spark, "corpus") as temp_dir:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the list of the records")
    arguments = parser.parse_args()
    run(build_session("corpus"), arguments.data).write.parquet(arguments.output)
