"""Documents made up for the tests, odd ones included."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, found string"


def documents(spark: SparkSession, texts: list, first_id: int = 0) -> DataFrame:
    """A row a text, or a row for each (id, text), with two columns whose names operators also use."""
    pairs = [t if isinstance(t, tuple) else (first_id + i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "made up", None if t is None else len(t), "mine", "mine") for i, t in pairs], SCHEMA)


def random_words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


# Null, empty, white space alone, one word, no letters, other scripts, control characters.
ODD_TEXTS = [None, "", " \t\n ", "word", "12 34 -- !!", "Ünïcode wörds 漢字 здравствуй мир", "a\x00b\x1cc\x85d e", "\n\nsame line\nsame line\n", "x" * 5000]
