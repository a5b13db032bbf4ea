"""Rows that the tests of this folder share.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "the of and corn river stone élan über 東京 blue 42 seven tall wind under bridge".split()


def prose(seed: int, n: int) -> str:
    """``n`` random words with punctuation and line ends."""
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + str(draw.randrange(50)) + draw.choice([" ", " ", " ", ", ", ".\n", "  "]) for _ in range(n))


#: Null, empty, blank, one character, only white space at the ends, and long.
ODD_TEXTS = [None, "", " ", "x", "\n\t  y  \n", "a'll b's   c　d", "É" * 300, "word " * 3000, prose(1, 40000)]


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Documents with columns whose names an operator may use itself."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, "en", f"src{n % 3}", len(t or ""), n, "x") for n, (i, t) in enumerate(zip(ids, texts, strict=True))]
    kinds = "doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint, spans string"
    return spark.createDataFrame(rows, kinds)


def stored(df: DataFrame, folder) -> DataFrame:
    """``df`` written to ``folder`` and read back."""
    df.write.parquet(str(folder))
    return df.sparkSession.read.parquet(str(folder))
