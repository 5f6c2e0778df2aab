"""Small invented documents and the odd rows that every corpus job must survive."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and river stone cloud maple turn seven light under quiet market door paper winter glass road".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ing", "er"]) + str(draw.randrange(40) or "") for _ in range(words))


def table(spark: SparkSession, texts: list[tuple[int | None, str | None]], **columns: str) -> DataFrame:
    rows = [(i, text, columns.get("lang", "en"), columns.get("source", "a"), len(text or "")) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty and blank texts, a null id, a repeated row, one very long word and one very long text."""
    return [
        (1, None), (2, ""), (3, " \n\t "), (None, prose(1, 60)), (4, prose(2, 80)), (4, prose(2, 80)),
        (5, "x" * 300_000), (6, prose(3, 40_000)), (7, "one two"), (8, "ééé 漢字 \U0001f600 end"),
    ]
