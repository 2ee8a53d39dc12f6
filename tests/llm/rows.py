"""Documents that the tests make up, odd ones included."""

import random

SCHEMA = "doc_id bigint, text string, source string, fingerprint string, component_id bigint, share int, n_tokens int"
WORDS = ("the of and river stone bright carries under morning light table seven walk window paper quiet garden letter "
         "market cloud engine harbour field copper winter silver orange village mirror thunder").split()


def sentence(draw: random.Random, length: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(length))


def documents(spark, texts, sources=None):
    """A table of the texts, numbered from 0, with columns whose names also occur inside the operators."""
    sources = sources or ["web"] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", 7, 1, 2) for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA).repartition(3)


ODD_TEXTS = [None, "", " \t\n", "one", "one two", "ONE two", "naïve  café 東京 🙂\r\n\tend  ", "a" * 5000, "don't they're 12345 !!??  \n\n x"]
