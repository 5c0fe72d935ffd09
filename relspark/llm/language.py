"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter n-grams (one to three letters,
words padded with a blank) by rank. A text belongs to the language whose profile
its own ranking is least out of place with: each of the text's n-grams adds the
distance between its two ranks, or the profile's length where the profile lacks it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relspark.llm.corpus import read_documents, ship_library

UNKNOWN = "und"
PROFILE_SIZE = 400
#: About how many labelled documents of each language the profiles are learnt from.
DOCUMENTS_PER_LANGUAGE = 2000
#: Below this score a text resembles no learnt language.
MIN_SCORE = 0.05

WORDS = re.compile(r"[^\W\d_]+")
WORDS_AT_ONCE = 200_000
BITS = 21  # of a code point


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, packed into integers and ascending, with their counts."""
    words = WORDS.findall((text or "").lower())
    parts = []
    for at in range(0, len(words), WORDS_AT_ONCE):
        padded = f" {' '.join(words[at:at + WORDS_AT_ONCE])} "
        one = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.int64)
        two = one[:-1] << BITS | one[1:]
        three = two[:-1] << BITS | one[2:]
        blank = one == 32
        parts.append(np.unique(np.concatenate([one[~blank], two, three[~blank[1:-1]]]), return_counts=True))
    if len(parts) == 1:
        return parts[0]
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def ranked(text: str | None, size: int) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first, ties by value."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


class Profiles:
    """The learnt languages' rankings, laid out so that one lookup serves all languages."""

    def __init__(self, rankings: dict[str, list[int]], size: int):
        self.languages, self.size = sorted(rankings), size
        self.grams = np.unique(np.array([g for r in rankings.values() for g in r], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(rankings)), -1, np.int64)
        for column, language in enumerate(self.languages):
            found = np.searchsorted(self.grams, np.array(rankings[language], np.int64))
            self.ranks[found, column] = np.arange(len(found))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is: 1 for the same ranking, 0 for nothing in common."""
        own = ranked(text, self.size) if any(map(str.isalpha, text or "")) else ()
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        theirs = self.ranks[np.where(self.grams[at] == own, at, -1)]
        apart = np.where(theirs < 0, self.size, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], 1 - float(apart[best]) / (self.size * len(own))


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE,
                   documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> Profiles:
    """Learn a profile for each label from a bounded sample of the labelled rows.

    The sample takes rows by a hash of their text, so it is the same in every run; a
    language with fewer rows than the bound is taken whole. Rows without text or label are left out.
    """
    ship_library(labelled.sparkSession)
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles({}, size)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, documents_per_language / n)])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = rows.filter((draw < share[F.col("lang")]) | (share[F.col("lang")] >= 1))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                grams, counts = gram_counts(" ".join(texts))
                yield pd.DataFrame({"lang": language, "gram": grams, "n": counts})

    totals = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    rankings: dict[str, list[int]] = {language: [] for language in sizes}
    for row in top.orderBy("lang", "rank").collect():  # at most `size` rows a language
        rankings[row["lang"]].append(row["gram"])
    return Profiles({k: v for k, v in rankings.items() if v}, size)


def identify(text: Column, profiles: Profiles) -> Column:
    """struct<lang, score> of each text; a text without letters, or NULL, is ``und`` with score 0."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id, from which nothing is learnt."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document; labels of held-out documents are not read."""
    docs = read_documents(spark, base_dir)
    profiles = learn_profiles(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose text resembles a language learnt from the labelled ones; other columns stay as they are.

    Where no language could be learnt, for want of labels, all texts with letters are kept.
    """
    profiles = learn_profiles(docs.filter(~held_out()))
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify(F.col("text"), profiles)
    return docs.filter((found["lang"] != UNKNOWN) & (found["score"] >= min_score))
