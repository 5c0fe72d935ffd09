"""Small made-up corpora with copies, near copies, shared passages and awkward rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": ["the", "and", "ing", "wh", "ou", "st"], "de": ["der", "sch", "ung", "ei", "zu", "ä"]}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + rng.choice(["", "", "", ".", ",\n"])
                    for _ in range(words))


def corpus(seed: int = 1) -> list[dict]:
    rng, texts = random.Random(seed), []
    passage = prose(rng, "en", 30)
    for i in range(60):
        lang = rng.choice(list(SYLLABLES))
        texts.append((prose(rng, lang, rng.choice([3, 40, 200])), lang))
        if i % 5 == 0:
            text, lang = rng.choice(texts)
            texts.append((rng.choice([text, text.replace(" ", "  "), text.replace(" ", "\t\n"), f"{text} end", passage + text]), lang))
    texts += [(None, "en"), ("", None), (" \n", "de"), ("7", None), ("x" * 300, None), ("x" * 400, None), ("é́ 漢字 \x00 ▁ <|end|>", None)]
    return [{"doc_id": i, "text": t, "lang": lang, "source": rng.choice(["a", "b", "c", None]), "n_chars": len(t or "")}
            for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="session")
def rows() -> list[dict]:
    return corpus()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The corpus with extra columns whose names clash with those that operators use."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return df.withColumns({"row_hash": F.lit(1), "key": F.lit("k"), "block": F.lit(None).cast("string"), "start": F.lit(0)})


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
