"""Prose of invented words for the tests."""

from __future__ import annotations

import random

SYLLABLES = {
    "first": ["ba", "do", "ki", "lu", "me", "no", "ra", "ti"],
    "second": ["schr", "ach", "und", "ein", "icht", "ger", "zu", "welt"],
    "third": ["eau", "ille", "que", "ois", "ent", "amb", "ou", "phi"],
}


def vocabulary(kind: str = "first", size: int = 400, seed: int = 1) -> list[str]:
    rng = random.Random(f"{kind}{seed}")
    return ["".join(rng.choices(SYLLABLES[kind], k=rng.randint(2, 4))) + str(kind[0]) for _ in range(size)]


def prose(rng: random.Random, words: int, kind: str = "first") -> str:
    return " ".join(rng.choices(vocabulary(kind), k=words))
