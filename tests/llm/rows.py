"""Small document tables that the tests of this folder build."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row int"


def made_up_texts(count: int, seed: int = 1) -> list[str | None]:
    """Texts made up for the tests: shared lines, copies, repeated passages, nulls, blanks and long texts."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 7)))
    shared = [" ".join(word() for _ in range(draw.choice((2, 5, 60)))) for _ in range(6)]
    texts: list[str | None] = [None, "", " \n\t\n", "a", "A\nB  c", "x" * 3000, "ab " * 700]
    while len(texts) < count:
        lines = [draw.choice(shared) if draw.random() < 0.3 else " ".join(word() for _ in range(draw.randint(0, 40))) for _ in range(draw.randint(1, 12))]
        texts.append(draw.choice(texts[3:]).upper() if draw.random() < 0.1 else "\n".join(lines))
    return texts


def documents(spark, texts: list[str | None], parts: int = 3):
    """A document table with null languages and sources, and extra columns named like the operators' own."""
    rows = [(i, t, (None, "en", "de")[i % 3], (None, "a", "b", "b", "b")[i % 5], len(t or ""), "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)
