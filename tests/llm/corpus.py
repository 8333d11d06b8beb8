"""Small test corpora. All text, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that operators use for helper columns, and two that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_fields",
    "_place",
    "_salt",
    "_pieces",
    "_slice",
    "_spans",
    "_use",
    "count",
    "a.b",
    "c`d",
)

SYLLABLES = {
    "aa": "ka lo mi tu ra ne vo si".split(),
    "bb": "sch ung keit ber ich tz ver ä".split(),
    "cc": "ция ост пре ни ка ло ть ый".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate texts, rows and ids."""
    base_rows = [
        (doc_id, generate_text(doc_id, 40 + doc_id, lang), lang, f"s{doc_id % 4}")
        for doc_id, lang in enumerate(["aa", "bb", "cc"] * 8)
    ]
    return [
        *base_rows,
        base_rows[3],
        base_rows[3],
        (30, base_rows[0][1], "aa", None),
        (31, base_rows[0][1].upper(), None, "s1"),
        (32, None, "aa", "s1"),
        (33, "", "bb", "s2"),
        (34, " \t\r\n", "aa", ""),
        (35, "12 + 34 = 46", "aa", "s0"),
        (36, generate_text(36, 30_000), "aa", "s0"),
        (
            37,
            f"{generate_text(37, 50)} 🙂\0 write to kim.77@mail.example.com {base_rows[6][1]}",
            "aa",
            "é",
        ),
        (38, generate_text(38, 60), "aa", "s3"),
        (38, generate_text(39, 60), "aa", "s3"),
        (-5, "x" * 5000, None, None),
        (None, generate_text(40, 60, "bb"), "bb", "s2"),
        (None, base_rows[9][1], "aa", "s2"),
        (None, None, None, None),
    ]


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return create_small_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, each set to its own name, and a map column, which Spark can neither sort nor hash."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        F.expr("map('k', 1) AS tags"),
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged in every row."""
    assert rows and all(
        row[name] == name and row.tags == {"k": 1}
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


def read_sample_rows(sample_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a table from the sample directory without Spark."""
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


def assert_native(df: DataFrame) -> None:
    """Assert that the physical plan has no Python, pandas or Arrow operators."""
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
