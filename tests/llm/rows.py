"""Small made-up tables with the oddities that operators must cope with."""

from __future__ import annotations

import random

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omikron pi rho sigma tau ypsilon".split()
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Documents with copies, near copies, nulls, repeated rows and ids, an empty and a very long text."""
    rng = random.Random(seed)
    base = [prose(rng, rng.randrange(1, 120)) for _ in range(n)]
    texts = [*base, *base[:15], *[t + " end" for t in base[:15]], None, None, "", " \t\n", "É" * 5, "one", "one two", prose(rng, 30_000)]
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "a", "a", "b", "c", None]), None if t is None else len(t)) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, "no id at all", "en", "b", 12), (None, None, None, None, None), (4, "the same id, another text", "en", "a", 25)]


def frame(spark, rows: list[tuple], schema: str = DOCUMENT_SCHEMA):
    return spark.createDataFrame(rows, schema)
