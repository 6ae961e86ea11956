"""Small tables of invented texts with odd rows, for the corpus tests."""

from __future__ import annotations

import random

WORDS = ["the", "of", "and", "river", "stone", "Über", "naïve", "light", "MIT", "License", "apache", "general", "public",
         "42", "it's", "end.", "Stop!", "a b", "x--y", "日本", "mill", "cloud", "verb", "green"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, n_words string"


def sentence(rng: random.Random, low: int, high: int) -> str:
    return rng.choice(["", " "]) + rng.choice([" ", " ", "  ", "\t"]).join(rng.choice(WORDS) for _ in range(rng.randint(low, high)))


def made_texts(seed: int = 1, count: int = 60) -> list[str | None]:
    """Texts of many lengths with exact copies, near copies, shared lines, nulls, empty and blank texts, and a long one."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t ", "one", "two words", None, "\n\n", "one"]
    shared = ["\n".join(sentence(rng, 5, 12) + "." for _ in range(3)) for _ in range(3)]
    for _ in range(count):
        lines = [sentence(rng, 1, 14) + rng.choice(["", ".", "!"]) for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.4:
            lines.insert(rng.randint(0, len(lines)), rng.choice(shared))
        texts.append("\n".join(lines))
    for text in rng.sample(texts[8:], count // 3):
        words = text.split(" ")
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words))
    texts.append(" ".join(rng.choice(WORDS) for _ in range(20_000)))
    return texts


def made_documents(spark, texts: list[str | None] | None = None):
    """The texts as documents, with columns whose names clash with those that operators add, and one repeated row."""
    texts = made_texts() if texts is None else texts
    rows = [(i, t, "en", f"src{i % 3}", len(t or ""), "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-2:-1], SCHEMA)
