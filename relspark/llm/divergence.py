"""How the sources of a language differ in their use of words.

A first pass counts in how many documents of its language each term occurs, and keeps the frequent ones. They
are dealt to shards of some thousand terms, and each shard gets a minimal perfect hash: a number for every
term, with the term stored to turn others away. A second pass recounts the texts with those hashes at
hand: each group of a language and a source has an array of counts for a shard, and a term's number is its place.

The hashes are sent to all tasks in bundles of a fixed size. A vocabulary that needs several bundles takes
as many passes over the texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relspark.llm.corpus import read_documents, ship_library
from relspark.llm.perfect_hash import PerfectHash, hashes
from relspark.session import fresh_path

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
UNIT = 1_000_000_000

#: About how many terms share a perfect hash.
SHARD_TERMS = 8192
#: The most bytes of perfect hashes that tasks hold at once, but for one shard.
BUNDLE_BYTES = 64 << 20
#: The most counts that a task holds before it hands them on.
HELD_COUNTS = 1 << 22
#: About how many sources are compared with as many others at once.
SOURCES = 32

#: The seed of Spark's xxhash64, by which terms are dealt to shards.
SPARK_SEED = 42

#: ASCII letters in lower case and all bytes of other characters stay; the rest parts terms.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

KEY = ["lang", "source"]


def terms(text: str | None) -> list[bytes]:
    """Runs of letters and of characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(FOLDED).split() if text else []


def document_counts(docs: DataFrame) -> DataFrame:
    """lang, term and the number of documents of the language that have the term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = defaultdict(Counter)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found[lang].update(set(terms(text)))
            for lang, counts in found.items():
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(counts), pa.string()), "term": pa.array(list(counts), pa.binary()).cast(pa.string()),
                    "n": pa.array(list(counts.values()), pa.int64())})

    return docs.select("lang", "text").mapInArrow(count, "lang string, term string, n bigint").groupBy("lang", "term").agg(F.sum("n").alias("n"))


def hash_shards(vocabulary: DataFrame, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """lang, shard, shards (of the language), size, seed, levels and terms: one perfect hash a row."""

    def build(group: pa.Table) -> pa.Table:
        found = PerfectHash.of(group["term"].cast(pa.binary()).to_pylist())
        return pa.table({
            "lang": group["lang"][:1], "shard": group["shard"][:1], "shards": group["shards"][:1], "size": pa.array([len(group)], pa.int32()),
            "seed": pa.array([found.seed], pa.int32()), "levels": pa.array([[x.tobytes() for x in found.levels]], pa.list_(pa.binary())),
            "terms": pa.array([found.keys.cast(pa.string()).to_pylist()], pa.list_(pa.string()))})

    shards = vocabulary.groupBy("lang").agg(F.ceil(F.count("*") / shard_terms).cast("int").alias("shards"))
    dealt = vocabulary.join(shards, "lang").select("lang", "term", F.pmod(F.xxhash64("term"), "shards").cast("int").alias("shard"), "shards")
    # Without this, a join by language would leave all shards of a language in one task.
    return dealt.repartition("lang", "shard").groupBy("lang", "shard").applyInArrow(
        build, "lang string, shard int, shards int, size int, seed int, levels array<binary>, terms array<string>")


class Counts:
    """Counts of each group's terms, in one array for each shard, by the terms' numbers."""

    def __init__(self, shards: list[tuple]):
        self.hashes, self.shards, self.held, self.size = {}, {}, {}, 0
        for lang, shard, count, seed, levels, stored in shards:
            self.shards[lang] = count
            self.hashes[lang, shard] = PerfectHash(seed, [np.frombuffer(x, np.int32) for x in levels], pa.array(stored, pa.string()).cast(pa.binary()))

    def add(self, lang: str, source: str, counted: Counter) -> None:
        keys, n = list(counted), np.fromiter(counted.values(), np.int64, len(counted))
        shard = hashes(keys, SPARK_SEED).view(np.int64) % self.shards[lang]
        order = np.argsort(shard, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            if (known := self.hashes.get((lang, int(shard[own[0]])))) is None:
                continue  # in another bundle
            number = known.find([keys[i] for i in own])
            place = (lang, source, int(shard[own[0]]))
            if place not in self.held:
                self.held[place] = np.zeros(len(known.keys), np.int64)
                self.size += len(known.keys)
            self.held[place][number[number >= 0]] += n[own][number >= 0]

    def hand_on(self) -> Iterator[pa.RecordBatch]:
        for (lang, source, shard), counts in self.held.items():
            if len(slot := np.flatnonzero(counts)):
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(slot), pa.string()), "source": pa.array([source] * len(slot), pa.string()),
                    "shard": pa.array(np.full(len(slot), shard), pa.int32()), "slot": pa.array(slot, pa.int32()), "n": counts[slot]})
        self.held, self.size = {}, 0


def recount(docs: DataFrame, hashed: DataFrame, path: str, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """lang, source, shard, slot and n: how often each group has each term of the perfect hashes."""
    spark = docs.sparkSession
    size = F.aggregate("levels", F.lit(0).cast("bigint"), lambda a, x: a + F.octet_length(x)) + F.aggregate(
        "terms", F.lit(0).cast("bigint"), lambda a, x: a + F.octet_length(x) + 4)
    before = F.sum("bytes").over(Window.orderBy("lang", "shard"))  # a row for each shard, without its terms
    bundles = hashed.select("lang", "shard", size.alias("bytes")).withColumn("bundle", F.floor(before / bundle_bytes))
    bundles = bundles.select("lang", "shard", "bundle").checkpoint()
    for number in sorted(x.bundle for x in bundles.select("bundle").distinct().collect()):
        own = hashed.join(bundles.filter(F.col("bundle") == number), ["lang", "shard"])
        sent = spark.sparkContext.broadcast([tuple(x) for x in own.select("lang", "shard", "shards", "seed", "levels", "terms").collect()])

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            counts = Counts(sent.value)
            for batch in batches:
                found = defaultdict(Counter)
                for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                    if lang in counts.shards:
                        found[lang, source].update(terms(text))
                for (lang, source), counted in found.items():
                    if counted:
                        counts.add(lang, source, counted)
                    if counts.size > HELD_COUNTS:
                        yield from counts.hand_on()
            yield from counts.hand_on()

        parts = docs.select(*KEY, "text").mapInArrow(count, "lang string, source string, shard int, slot int, n bigint")
        parts.groupBy(*KEY, "shard", "slot").agg(F.sum("n").alias("n")).write.mode("append").parquet(path)
        sent.unpersist()
    schema = "lang string, source string, shard int, slot int, n bigint"
    return spark.read.schema(schema).parquet(path) if not bundles.isEmpty() else spark.createDataFrame([], schema)


#: A term's smoothed share of a group's terms, in billionths, at least 1.
SHARE = f"1 + (cast(coalesce(n, 0) + {SMOOTHING} as decimal(20, 0)) * {UNIT}BD) div cast(nullif(total + {SMOOTHING} * kept, 0) as decimal(20, 0))"


def top_terms(counts: DataFrame, groups: DataFrame, hashed: DataFrame, most: int) -> DataFrame:
    """The terms that a group uses more than its language does, those with the largest difference first."""
    langs = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("kept").alias("kept"))
    stored = hashed.select("lang", "shard", F.posexplode("terms").alias("slot", "item"))
    usual = counts.groupBy("lang", "shard", "slot").agg(F.sum("n").alias("n")).join(langs, "lang").join(stored, ["lang", "shard", "slot"])
    usual = usual.select("lang", "shard", "slot", "item", F.expr(SHARE).alias("usual"))
    own = counts.join(groups, KEY).select(*KEY, "shard", "slot", F.expr(SHARE).alias("share"))
    over = own.join(usual, ["lang", "shard", "slot"]).filter("share > usual")
    return ranked(over.select(*KEY, F.lit("term").alias("part"), "item", (F.col("share") - F.col("usual")).alias("value"))).filter(F.col("rank") <= most)


def ranked(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*KEY).orderBy(F.desc("value"), "item")))


def compare(group: pa.Table) -> pa.Table:
    """The summed differences between the shares of two blocks of sources, or within one block, for a shard's terms."""
    group = group.sort_by("source")
    names, block = group["source"].to_pylist(), group["block"].to_numpy()
    first, second = group["first"][0].as_py(), group["second"][0].as_py()
    shares = np.repeat(group["absent"].to_numpy()[:, None], group["size"][0].as_py(), axis=1)
    found = group["found"].combine_chunks()
    cells = found.flatten()
    shares[pc.list_parent_indices(found).to_numpy(), cells.field("slot").to_numpy()] = cells.field("share").to_numpy()
    others, a, b, value = np.flatnonzero(block == second), [], [], [np.empty(0, np.int64)]
    for i in np.flatnonzero(block == first).tolist():
        met = others[others > i] if first == second else others
        a += [names[i]] * len(met)
        b += [names[j] for j in met]
        value.append(np.abs(shares[met] - shares[i]).sum(axis=1))
    return pa.table({"lang": pa.array([group["lang"][0].as_py()] * len(a), pa.string()), "source": pa.array(a, pa.string()),
                     "item": pa.array(b, pa.string()), "value": np.concatenate(value)})


def source_distances(counts: DataFrame, groups: DataFrame, hashed: DataFrame, sources: int = SOURCES) -> DataFrame:
    """Each source with every other one of its language and how far their shares of all terms are apart.

    The terms are compared shard by shard, and the sources of a shard in blocks, so no task holds them all.
    """
    found = counts.join(groups, KEY).select(*KEY, "shard", F.struct("slot", F.expr(SHARE).alias("share")).alias("cell"))
    found = found.groupBy(*KEY, "shard").agg(F.collect_list("cell").alias("found"))  # at most a shard's terms
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / sources).cast("int").alias("blocks"))
    # A language without frequent terms still has its pairs, all at distance 0.
    shards = blocks.join(hashed.select("lang", "shard", "size"), "lang", "left").fillna({"shard": -1, "size": 0})
    rows = groups.withColumn("n", F.lit(0)).withColumn("absent", F.expr(f"coalesce({SHARE}, 0)")).join(shards, "lang")
    rows = rows.join(found, [*KEY, "shard"], "left").withColumn("block", F.pmod(F.xxhash64("source"), "blocks").cast("int"))
    met = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select(*KEY, "shard", "size", "absent", "found", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    met = met.repartition("lang", "shard", "first", "second")
    parts = met.groupBy("lang", "shard", "first", "second").applyInArrow(compare, "lang string, source string, item string, value bigint")
    pairs = parts.groupBy(*KEY, "item").agg(F.sum("value").alias("value"))
    both = pairs.select(*KEY, "item", "value").union(pairs.select("lang", "item", "source", "value"))
    return ranked(both.select(*KEY, F.lit("pair").alias("part"), "item", "value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, shard_terms: int = SHARD_TERMS,
                  bundle_bytes: int = BUNDLE_BYTES, sources: int = SOURCES) -> DataFrame:
    """How far the sources of each language are apart, and the terms by which each differs from its language.

    Terms count if ``least_documents`` documents of the language have them. Returns lang, source, part, item, value
    and rank. Rows of part "pair" name another source, with the summed difference of all terms' smoothed
    shares; rows of part "term" name up to ``top`` terms that the source uses more than its language. Values are
    in billionths. NULL in text, lang or source counts as ''; repeated rows count each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*KEY, "text")])
    folder = fresh_path(spark, "divergence")
    hash_shards(document_counts(docs).filter(F.col("n") >= least_documents), shard_terms).write.parquet(f"{folder}/hashes")
    hashed = spark.read.parquet(f"{folder}/hashes")
    counts = recount(docs, hashed, f"{folder}/counts", bundle_bytes)
    totals = counts.groupBy(*KEY).agg(F.sum("n").alias("total"))
    kept = hashed.groupBy("lang").agg(F.sum("size").alias("kept"))
    groups = docs.select(*KEY).distinct().join(totals, KEY, "left").join(kept, "lang", "left").fillna(0, ["total", "kept"]).checkpoint()
    return source_distances(counts, groups, hashed, sources).unionByName(top_terms(counts, groups, hashed, top))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of the documents table."""
    return audit_sources(read_documents(spark, base_dir))
