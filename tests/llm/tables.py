"""Small tables of invented documents for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(count)]


def documents(spark, texts: dict[int | None, str | None] | list, extra: bool = False):
    """A documents table; with ``extra``, columns whose names the operators
    use themselves."""
    rows = list(texts.items() if isinstance(texts, dict) else texts)
    data = [(i, t, "en", f"src{(i or 0) % 3}", len(t or "")) for i, t in rows]
    df = spark.createDataFrame(data, SCHEMA)
    if extra:
        names = ("ids", "digest", "chars", "words", "row", "known", "other", "n_tokens", "features")
        df = df.selectExpr("*", *[f"'x' AS {name}" for name in names])
    return df


#: Null, empty, blank, repeated and very long texts, and a row without id.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "a b c d"), (4, "a b c d"), (5, "a b c d"), (None, "a b c d"), (6, "x" * 200_000), (7, "é ü ñ " * 30_000)]
