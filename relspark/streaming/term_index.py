"""An index of the words in film titles and descriptions, kept in step with the film change feed.

The index is a table of terms and the films that have them, in buckets by term. A change to some films
rewrites only the buckets of the terms that they had or have, and a search reads only those of its own
terms. Relevance weighs a term by how rare it is among all films.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.functions.columns import normalize_term, tokens
from relspark.operators.changes import split_changes
from relspark.session import fresh_path
from relspark.sources.tables import RentalTables
from relspark.streaming.film_text import FilmMirror
from relspark.streaming.state import BUCKETS, BucketedTable

POSTINGS = "term string, film_id bigint, occurrences bigint"


def postings(films: DataFrame) -> DataFrame:
    """Each film's terms and how often its title and description have them."""
    words = F.concat(tokens("title"), F.coalesce(tokens("description"), F.array()))
    return films.select(F.explode(words).alias("term"), "film_id").groupBy("term", "film_id").agg(F.count("*").alias("occurrences"))


class TermIndex:
    """The stored index and the films that it covers, below a folder. ``films`` are those it starts with."""

    def __init__(self, spark: SparkSession, root: str, films: DataFrame, buckets: int = BUCKETS):
        self.spark = spark
        self.films = FilmMirror(spark, root, films, exact=True, buckets=buckets)
        self.terms = BucketedTable(spark, root, "terms", POSTINGS, ["term", "film_id"], buckets)
        if self.terms.record() is None:
            self.terms.replace(-1, postings(self.films.read_latest()))

    def apply(self, changes: DataFrame, version: int) -> None:
        """Bring films and index up to date with rows of the change feed; ``version`` grows with each call.

        A call that was cut short may be made again with the same version. Malformed changes are ignored.
        """
        ids = self.films.apply(split_changes(changes)[0], version)
        buckets = self.films.texts.touched(ids)
        before, after = (self.films.texts.read_latest(v, buckets).join(ids, "film_id", "left_semi") for v in (version, version + 1))
        self.terms.replace(version, postings(after), postings(before))

    def weighted(self, found: DataFrame) -> DataFrame:
        """Add the score to all rows of some terms: occurrences times the squared log of how rare the term is."""
        films = self.films.read_latest().count()
        rarity = F.log10(F.lit(float(films)) / F.count("*"))
        return found.join(found.groupBy("term").agg(rarity.alias("rarity")), "term").select(
            "term", "film_id", "occurrences", (F.col("occurrences") * F.col("rarity") * F.col("rarity")).alias("score"))

    def read_latest(self) -> DataFrame:
        """term, film_id, occurrences and score of the whole index."""
        return self.weighted(self.terms.read_latest())

    def search(self, text: str | list[str]) -> DataFrame:
        """film_id and relevance of the films that have any of the words, the most relevant first."""
        words = {normalize_term(w) for w in (text.split() if isinstance(text, str) else text)}
        words = sorted(words | {unicodedata.normalize("NFC", w) for w in words})  # scripts such as Hangul are stored composed
        asked = self.spark.createDataFrame([(w,) for w in words], "term string")
        found = self.terms.read_latest(buckets=self.terms.touched(asked)).filter(F.col("term").isin(words))
        return self.weighted(found).groupBy("film_id").agg(F.sum("score").alias("relevance")).orderBy(F.desc("relevance"), "film_id")


def film_term_index(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Index the film catalogue, bring the index up to date with the change feed, and return it with its scores."""
    db = RentalTables(spark, base_dir)
    index = TermIndex(spark, root or fresh_path(spark, "term-index"), db.film)
    index.apply(db.film_changes, 0)
    return index.read_latest()
