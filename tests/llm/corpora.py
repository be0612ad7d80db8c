"""Small corpora for the tests. All texts are made up for them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = ("river stone garden winter lamp bridge copper forest letter island market window thunder "
         "paper saddle ember violin harbor meadow kettle orchard lantern pepper cradle").split()


def prose(seed: int, n: int) -> str:
    """``n`` random words with some punctuation and line breaks."""
    chance = random.Random(seed)
    return "".join(chance.choice(WORDS) + chance.choice([" ", " ", " ", ", ", ". ", "\n"]) for _ in range(n)).strip()


def odd_rows() -> list[tuple]:
    """Nulls, empty and blank texts, one very long text, ties, repeats, and no words at all."""
    return [(1, None), (2, ""), (3, " \t\n"), (4, prose(4, 60)), (5, prose(4, 60)), (6, prose(6, 30_000)),
            (7, "word"), (8, "WORD"), (9, "!!! ???"), (10, "Ünïcödé — ß 中文 🙂\r\nx"), (11, "a  b \n\n c|d <|endoftext|>")]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents with further columns whose names operators may use themselves."""
    clashing = "key string, n long, size long, digest string, grams string, unit long, lines string, place int"
    return spark.createDataFrame([(*r, "x", 1, 1, "x", "x", 1, "x", 1) for r in rows], f"doc_id long, text string, {clashing}")
