"""Small edge-case corpora for tests. All text is synthetic."""

import hashlib
import re
from collections import Counter
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Column names that could collide with the operators' internal helper columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "found",
    "draw",
    "_computed",
    "_found",
    "_plan",
    "_salt",
    "a.b",
    "offset",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed: object, num_words: int) -> str:
    rng = Random(str(seed))
    syllables = "an be co da el fi go hu is ja ké lo mu ne or pa".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None, str | None]]:
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c ", "b"),
        (4, "one", "a"),
        (5, "ONE two Two É \U0001f600\x00 <|endoftext|>\n\nit's", "\U0001f600"),
        (6, generate_text("twice", 60), "b"),
        (6, generate_text("twice", 60), "b"),
        (7, generate_text("first", 70), None),
        (7, generate_text("second", 80), "￿"),
        (None, generate_text("nameless", 90), "a"),
        (None, generate_text("first", 70), "B"),
        (None, None, None),
        (-8, generate_text("long", 220_000), "a"),
        (9, "x" * 50_000, "b"),
        (10, "la " * 400 + "\nsame line\nother\nsame line\n \n \nsame line\r", "a"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def edge_case_df(spark) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(edge_case_documents(), DOCUMENTS_SCHEMA)
    )


def empty_df(spark) -> DataFrame:
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)


def assert_same_documents(rows: list, expected: list[tuple]) -> None:
    """Assert that the documents match as a multiset and the conflicting columns are unchanged."""
    assert Counter((row.doc_id, row.text, row.source) for row in rows) == Counter(
        expected
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
