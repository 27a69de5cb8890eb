"""Small made-up corpora with odd rows: nulls, empty, repeated, long and foreign texts."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, text_hash string"


def documents(n: int = 40, seed: int = 5) -> list[tuple]:
    pick = random.Random(seed)
    words = ["the", "of", "The", "tree", "seas", "wood,", "stone.", "été", "漢字", "don't", "it's", "42", "x" * 300]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(n)]
    texts += [None, "", " ", "a  b\n\n c\t", " lead", "trail ", "<|endoftext|> mark", "a\x1cb\x85c\xa0d 　e", "🙂" * 50, texts[0], texts[0], None]
    texts.append(" ".join(pick.choices(words, k=20_000)))
    return [(i * 3, t, "en", [None, "web", "web", "books"][i % 4], len(t or ""), "clashes with nothing") for i, t in enumerate(texts)]


def near_copies(seed: int = 3) -> list[tuple]:
    """Groups of texts with single words changed, beside unrelated ones."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    rows = []
    for _ in range(8):
        base = [word() for _ in range(60)]
        for k in range(5):
            copy = list(base)
            for _ in range(k):
                copy[pick.randrange(60)] = word()
            rows.append(" ".join(copy))
    rows += [rows[0], None, "", "three words only", "Three words ONLY"]
    return [(i, t) for i, t in enumerate(rows)]
