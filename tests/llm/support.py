"""Helpers for building small test corpora. All text here and in the tests is synthetic."""

import os
import random
from collections.abc import Iterable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import literal_frame

SYLLABLES = {
    "aa": "ka ki ku to ta mi mo na no ri".split(),
    "bb": "sch ung ber ein ach lich keit zu ö ß".split(),
    "cc": "eau oi ré que ç elle ment è aux on".split(),
}

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name a folder of tokenizers",
)


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    """Generate random words in a synthetic language, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id``, ``text`` and the ``extra_schema`` columns."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return literal_frame(spark, list(rows), schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs escaping, all set to ``"mine"``."""
    return df.withColumns(dict.fromkeys([*names, "odd.`name"], F.lit("mine")))


def assert_columns_unchanged(rows: Sequence, *names: str) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged."""
    assert {row[name] for row in rows for name in (*names, "odd.`name")} == {"mine"}


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
