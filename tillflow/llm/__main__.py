"""Run one corpus operator, with its default settings, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm import (
    classifier,
    decontamination,
    divergence,
    languages,
    licenses,
    line_chunks,
    mixing,
)
from tillflow.llm.chat_template import format_chats
from tillflow.llm.near_duplicates import query_near_duplicates
from tillflow.llm.records import write_records
from tillflow.llm.tables import DOCUMENTS, read_corpus_table
from tillflow.llm.tokenizing import WordEncoder, default_tokenizer_file, load_tokenizer
from tillflow.session import build_session


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training text and loss mask for each conv_id of chat_records.parquet (conv_id, turn, JSON record)."""
    return format_chats(spark.read.parquet(f"{data_dir}/chat_records.parquet"))


REPORTS = {
    "benchmark_leaks": decontamination.query_benchmark_leaks,
    "chats": formatted_chats,
    "languages": languages.query_languages,
    "license_report": licenses.query_license_report,
    "near_duplicates": query_near_duplicates,
    "quality_rules": divergence.query_quality_rules,
    "quality_scores": classifier.query_quality_scores,
    "repeated_chunks": line_chunks.query_repeated_chunks,
    "source_mix": mixing.query_source_mix,
}


def main(argv: Sequence[str] | None = None) -> None:
    descriptions = {name: report.__doc__ for name, report in REPORTS.items()}
    descriptions["token_records"] = (
        "All documents as binary token records, by ascending id."
    )
    parser = argparse.ArgumentParser(
        prog="python -m tillflow.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:16} {description}" for name, description in descriptions.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=descriptions, metavar="NAME", help="one of those below"
    )
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="where the corpus's tables are"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder for the result"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    if args.name in REPORTS:
        REPORTS[args.name](spark, args.data).write.parquet(args.output)
    else:
        encoder = WordEncoder(load_tokenizer(default_tokenizer_file()))
        write_records(
            read_corpus_table(spark, args.data, DOCUMENTS), args.output, encoder
        )


if __name__ == "__main__":
    main()
