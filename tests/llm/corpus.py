"""Small test corpora and reference implementations for verifying the operators. All text is synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "Émile émile",
    "a\xa0b\x1cc\x85d\u2003e",
    "nul\x00byte 🙂🙂 漢字 e\u0301",
    "  two\n\nwords  ",
    "same same same same same same",
    "line\r\nline\r\nline\n\n \nline",
    "12345 !!!",
]

# Names that the operators use for their output and intermediate columns.
_CONFLICTING_COLUMNS = """kept size count member group block row doc id lot step position score reason found digest rank
    component_id host path verdict rule vector scope target weights""".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and extra columns to test for name collisions."""
    rows = [
        (doc_id, text, "en", f"src{doc_id % 3}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in [*_CONFLICTING_COLUMNS, "odd.name"]),
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, sorted by the first column with nulls last."""
    return df.toArrow().sort_by(df.columns[0]).to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWER))


def generate_text(
    rng: Random, n_words: int, syllables: str = "ka lo mi ne ru sa ti vo pe du"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices(string.ascii_lowercase, k=8))
    return " ".join(words)


def reference_connected_components(
    vertices: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {vertex: vertex for vertex in vertices}

    def find_root(vertex: int) -> int:
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {vertex: find_root(vertex) for vertex in parent}
