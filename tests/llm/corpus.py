"""Small synthetic test corpora and edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

TEXT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ta ri mo ken su lo pa dir we nu go bel fi ha jo cy"
# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id size count score predicted kept label row key draw group block token host path fingerprint"
    " secrets n_tokens lang_pred component_id taken weight pos license _0 a.b"
).split()


def generate_text(seed: int, n_words: int, syllables: str = SYLLABLES) -> str:
    """Generate text from random syllables, with occasional line breaks."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 15 + [".\n"]) for word in words).strip()


LONG_TEXT = generate_text(0, 150_000)
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, generate_text(5, 80)),
    (5, generate_text(5, 80)),
    (None, generate_text(6, 80)),
    (None, None),
    (-7, "Ünï ÇÖDÉ ΟΔΟΣ 雾区 \U0001f3e6\u00a0a\x00b\x1cc 12 e\u0301"),
    (2**62 + 1, LONG_TEXT),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to ``df`` whose names conflict with those used by the operators."""
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_texts_df(spark, rows) -> DataFrame:
    """Create a DataFrame of document IDs and texts, plus the conflicting columns."""
    return with_conflicting_columns(create_df(spark, TEXT_SCHEMA, rows))


def assert_columns_preserved(result_df: DataFrame, added_columns: list[str]) -> None:
    """Assert that each input column appears once and is unchanged unless in ``added_columns``."""
    assert sorted(result_df.columns) == sorted(
        {"doc_id", "text", *CONFLICTING_COLUMNS, *added_columns}
    )
    row = result_df.first()
    assert {row[name] for name in CONFLICTING_COLUMNS if name not in added_columns} == {
        "own"
    }
