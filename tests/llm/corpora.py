"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "text_key",
    "_key_hash",
    "fields",
    "score",
    "n_words",
    "copies",
    "words",
    "row",
    "component",
    "label",
)


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ri po ven dul"
) -> str:
    """Generate sentences of synthetic words and English stop words, 12 words per line."""
    pool = syllables.split()
    words = [
        (
            rng.choice(["the", "of", "and", "to", "in", "is"])
            if rng.random() < 0.3
            else "".join(rng.choices(pool, k=3))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (id, text) rows, adding the input index as ``place`` and the ``CONFLICTING_COLUMNS``."""
    indexed_df = create_df(
        spark,
        "doc_id bigint, text string, place int",
        [(*row, i) for i, row in enumerate(rows)],
    )
    return indexed_df.repartition(3).withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS}
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null and blank texts, null and duplicate ids, a duplicate row and special characters."""
    duplicate_row = (first_id, generate_text(random.Random(first_id), 40))
    texts = [None, None, "", " \n\t", "x", "Ünï ÇODE \U0001f600\x00 end\x1f \r\n\n"]
    text_cases = [(first_id + 1 + i, text) for i, text in enumerate(texts)]
    return [
        duplicate_row,
        duplicate_row,
        (first_id, "another text"),
        (None, "no id at all"),
        (None, None),
        *text_cases,
    ]


def collect_in_input_order(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.place)
