"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import to_tuples
from tests.shop import arrow
from tillflow.llm.tables import DOCUMENTS
from tillflow.schemas import Table

# Stop words and syllables for three synthetic languages.
LANGUAGES = {
    "aa": (
        "the of and to in is".split(),
        "th er on an re he in ed nd ha at en".split(),
    ),
    "bb": (
        "der und die zu von mit".split(),
        "sch ung keit ein ge ver ach ü ö tz pf".split(),
    ),
    "cc": ("и в не на что как".split(), "ст но то ко ра по ен ов ни пр ли".split()),
}
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key fields row spans leaks node size count slot score kept place hash _hash _word _bits "
    "features lang_pred n_words offset shard turns removed_lines"
).split()


def generate_text(seed: int, words: int = 120, lang: str = "aa") -> str:
    """Generate random text with one twelve-word sentence per line."""
    rng, (stop_words, syllables) = random.Random(seed), LANGUAGES[lang]
    tokens = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples of the table's leading columns. The remaining columns are null."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    column_names = [column.split()[0] for column in table.ddl.split(",")]
    return arrow(table, [dict(zip(column_names, row)) for row in rows])


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from ``(doc_id, text, lang, source)`` tuples, with extra columns to expose name collisions."""
    return make_df(spark, DOCUMENTS, rows).withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, "a.b")}
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, a duplicate row and an id collision."""
    return [
        (901, None, "aa", "web"),
        (902, "", None, "web"),
        (903, " \n\t", "aa", None),
        (904, "12 + 34 = 46", "aa", "web"),
        (None, generate_text(905), "aa", "web"),
        (906, generate_text(906), None, None),
        (906, generate_text(906), None, None),
        (907, generate_text(907), "aa", "books"),
        (907, generate_text(908, lang="bb"), "bb", "books"),
        (909, generate_text(909, words=200_000), "aa", "books"),
        (910, "İstanbul \U0001f600 é \x00 \x1c ΣΑΣ <|endoftext|> it's", "aa", "web"),
    ]


def assert_columns_preserved(df: DataFrame, *overwritten_cols: str) -> None:
    """Assert that the extra columns added by ``documents`` are unchanged, except for ``overwritten_cols``."""
    assert len(df.columns) == len(set(df.columns))
    preserved_cols = [
        f"`{name}`"
        for name in (*CONFLICTING_COLUMNS, "a.b")
        if name not in overwritten_cols
    ]
    assert set(to_tuples(df.select(*preserved_cols))) == {
        ("mine",) * len(preserved_cols)
    }


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.findall("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plan)
