"""Small made-up corpora with odd rows for the corpus tests."""

from __future__ import annotations

import random

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll lagoon marsh north ocean prairie".split()

DOC_SCHEMA = "doc_id long, text string, lang string, source string, extra string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


def documents() -> list[tuple]:
    """Ordinary, equal, near-equal, empty, null and very long texts; nulls in other columns; one repeated row."""
    long = prose(1, 30_000)
    rows = [
        (0, prose(2, 40), "en", "a", None),
        (1, prose(2, 40), "en", "b", "x"),
        (2, prose(2, 40).replace(" ", "\n "), "en", "a", "x"),
        (3, prose(3, 400), "en", "a", None),
        (4, prose(3, 400) + " more", None, None, None),
        (5, "", "en", "a", None),
        (6, None, None, "a", None),
        (7, " \t\n", "de", None, None),
        (8, long, "en", "a", None),
        (9, long + " tail", "en", "a", None),
        (10, "Ünïcode ÉÀ 漢字 emoji 🙂 end", "de", "b", None),
        (11, "one two", "en", "b", None),
        (11, "one two", "en", "b", None),
        (None, prose(5, 10), "en", "a", None),
    ]
    return rows + [(100 + i, prose(100 + i, 5 + 3 * i), "en", f"s{i % 5}", None) for i in range(60)]
