"""Quality rules under weak supervision.

Each rule looks at one property of a text and votes good or bad, or abstains. No rule is trusted:
expectation-maximisation estimates from all documents, without labels, how often each rule votes which
way on good and on bad texts. A text is kept if it is probably good, given all its votes, so one
mistaken rule doesn't drop it. Texts that are too short or mostly repeat themselves are dropped in
any case.

Only the number of documents with each combination of votes leaves the tasks, at most 3 to the power
of the number of rules.
"""

from __future__ import annotations

from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm.corpus import read_documents, ship_library, whole_text
from relspark.session import fresh_path

SYMBOLS = "#*$%&|<>"
PUNCTUATION = punctuation.encode()
WINDOW = 5
LEAST_WORDS = 10
#: The most words, in percent, that may lie in repeated windows.
MOST_REPEATED = 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_ended_lines", "n_capital_words",
          "n_doubled_words", "n_marks", "n_plain_words")

#: Rule: what it measures, by which count it is divided, from where it votes bad and from where good. Between the two
#: it abstains.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1, 0.02),
    "punctuation": ("n_marks", "word_chars", 0.12, 0.08),
    "capitals": ("n_capital_words", "n_words", 0.4, 0.15),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.3, 0.05),
    "repeated_words": ("n_repeat_words", "n_words", 0.15, 0.05),
    "doubled_words": ("n_doubled_words", "n_words", 0.2, 0.05),
    "plain_words": ("n_plain_words", "n_words", 0.6, 0.85),
    "sentence_ends": ("n_ended_lines", "n_lines", 0.1, 0.5),
}

#: A text with this many bad votes is first taken to be bad.
FIRST_BAD = 2
#: What share of all documents the belief weighs as much as that a vote may go any way on any text.
DOUBT = 0.001
STEPS = 500


def numbered(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers that are equal where both given ones are."""
    return np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1]


def repeated_words(words: list[bytes]) -> int:
    """The number of words in windows of five that occur more than once, the first occurrence included."""
    known: dict[bytes, int] = {}
    one = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    if len(words) <= WINDOW or len(known) == len(words):
        return 0
    two = numbered(one[:-1], one[1:])
    windows = numbered(numbered(two[:-2], two[2:])[:-1], one[4:])
    starts = np.flatnonzero(np.bincount(windows)[windows] > 1)
    return int(np.minimum(np.diff(starts, append=len(words)), WINDOW).sum())


def counts(text: str) -> tuple[int, ...]:
    """The counts of one text, in the order of COUNTS. Words are parted by ASCII white space, lines by line feeds."""
    raw = text.encode()
    words = raw.split()
    lines = [x for line in text.split("\n") if (x := line.encode()).strip()]
    capitals = sum(len(w) > 1 and w.isupper() for w in words)
    ended = sum(x.rstrip().endswith((b".", b"!", b"?", b":", "。".encode(), "！".encode(), "？".encode())) for x in lines)
    doubled = sum(a == b for a, b in zip(words, words[1:]))
    plain = sum(w.rstrip(".,;:!?").isalpha() for w in text.split())
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), ended, capitals, doubled, len(raw) - len(raw.translate(None, PUNCTUATION)), plain)


def vote(rule: str) -> Column:
    """1 for good, -1 for bad, 0 to abstain, as texts without words or lines make every rule do."""
    value, whole, bad, good = RULES[rule]
    way = 1 if good > bad else -1
    share = F.when(F.col(whole) > 0, way * F.col(value) / F.col(whole))
    return F.when(share <= way * bad, -1).when(share >= way * good, 1).otherwise(0).cast("int")


def estimate(votes: np.ndarray, documents: np.ndarray) -> tuple[float, np.ndarray]:
    """The share of good texts, and the share of bad votes among each rule's votes on bad and on good texts.

    ``votes`` holds the combinations of votes and ``documents`` how many texts have each. Each step counts the
    votes on the texts held to be good or bad, and from that judges the texts anew. A rule that would vote bad
    more often on good texts than on bad ones tells nothing, so the two can't change places.
    """
    sure, doubt = ((votes < 0).sum(axis=1) < FIRST_BAD).astype(float), max(1.0, DOUBT * documents.sum())
    for _ in range(STEPS):
        weights = np.stack([documents * (1 - sure), documents * sure])
        good = (weights[1].sum() + doubt) / (documents.sum() + 2 * doubt)
        rates = (weights @ (votes < 0) + doubt) / (weights @ (votes != 0) + 2 * doubt)
        useless = rates[0] < rates[1]
        rates[:, useless] = rates[:, useless].mean(axis=0)
        on_bad, on_good = evidence(rates)
        before, sure = sure, 1 / (1 + np.exp(-log_odds(good) - (votes < 0) @ on_bad - (votes > 0) @ on_good))
        if np.abs(sure - before).max(initial=0) < 1e-9:
            break
    return float(good), rates


def evidence(rates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each rule's bad and good votes add to the log odds of a good text; abstaining adds nothing."""
    return np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))


def log_odds(share: float) -> float:
    return float(np.log(share / (1 - share)))


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its counts, the votes, how probably it is good, and whether to keep it.

    Returns doc_id, the columns of COUNTS, base_failed, quality (0 to 1), kept and a column for each rule's
    vote. NULL texts count as empty: no rule votes, and base_failed holds. Repeated rows are judged and
    counted each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_library(spark)

    @F.pandas_udf(", ".join(f"{c} bigint" for c in COUNTS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([counts(t) for t in texts], columns=COUNTS, dtype="int64")

    path = fresh_path(spark, "quality")
    counted = docs.select(F.col(doc_id).alias("doc_id"), count(whole_text(text)).alias("found")).select("doc_id", "found.*")
    counted.withColumns({rule: vote(rule) for rule in RULES}).write.parquet(path)
    rows = spark.read.parquet(path)
    seen = rows.groupBy(*RULES).count().collect()
    votes = np.array([[x[r] for r in RULES] for x in seen], int).reshape(-1, len(RULES))
    good, rates = estimate(votes, np.array([x["count"] for x in seen], float))
    odds = F.lit(log_odds(good))
    for rule, on_bad, on_good in zip(RULES, *evidence(rates)):
        odds += F.when(F.col(rule) < 0, float(on_bad)).when(F.col(rule) > 0, float(on_good)).otherwise(0.0)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = rows.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))})
    return judged.select("doc_id", *COUNTS, "base_failed", "quality", (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), *RULES)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document."""
    return judge_quality(read_documents(spark, base_dir))
