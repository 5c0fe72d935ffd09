"""Mixing sources to target weights.

The words of each source are packed into blocks of fixed length. The mix is a row of
output shards with equally many slots; which source fills a slot is drawn at random,
without replacement from each source's quota of slots, so the counts per shard are
multinomial draws that add up to the targets. A source's slots run through a
pseudorandom permutation of its blocks, once, then again if its target asks for more
words than it has. Slots find their blocks by index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relspark.llm.corpus import BLANK, read_documents, whole_text
from relspark.session import checkpoint_root

BLOCK_WORDS = 256
SHARD_SLOTS = 4096
MAX_REPEATS = 3
SEED = 42
ROUNDS = 12
#: Documents are packed in this many groups a source, so that no source is packed by one task.
PACKING_GROUPS = 4096
SLOTS_AT_ONCE = 1 << 16

WORD = f"[^{BLANK}]+"


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def source_key(source: Column) -> Column:
    """The source as a join key that also matches NULL."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def permuted(x: Column, n: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0..n-1, chosen by the key, takes x.

    Each round pairs the positions up and swaps a pair or not by a hash that both share.
    """
    def swap(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(F.lit(SEED), turn, *key), n) - at, n)
        return F.when(F.xxhash64(turn, F.greatest(at, other), *key).bitwiseAND(1) == 1, other).otherwise(at)

    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), x.cast("bigint"), swap)


def share_out(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's target: its weight's share of all words, at most max_repeats times its size.

    ``sources`` has key, source_size and weight (above 0), one row a source. What a capped
    source can't take goes to the others by weight.
    """
    size = F.col("source_size") * F.lit(max_repeats)
    upward = Window.orderBy(size / F.col("weight"), "key")
    before, onward = upward.rowsBetween(Window.unboundedPreceding, -1), upward.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    level = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum(size).over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    capped = sources.withColumn("level", level).withColumn("capped", size <= F.col("level") * F.col("weight"))
    left = F.max(F.when(~F.col("capped"), F.col("level"))).over(everywhere)
    return capped.withColumn("target", F.when(F.col("capped"), size).otherwise(F.col("weight") * left).cast("double")).drop(
        "level", "capped")


def pack(sized: DataFrame) -> DataFrame:
    """Add ``start``: the number of words before each document in its source. ``sized`` has key, doc_id, size and row_hash."""
    dealt = sized.withColumn("pack", F.pmod(F.xxhash64("doc_id"), F.lit(PACKING_GROUPS)))
    groups = dealt.groupBy("key", "pack").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("key").orderBy("pack").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    within = Window.partitionBy("key", "pack").orderBy("doc_id", "row_hash").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("upto", F.sum("size").over(within)).join(groups, ["key", "pack"])
    return placed.withColumn("start", F.col("before") + F.col("upto") - F.col("size")).drop("pack", "upto", "before")


def draw_slots(sources: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS,
               shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """One row for each slot of the mix: shard, slot in the shard, the source's key and the block that fills it."""
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.least(F.round(F.col("target") * blocks / F.col("source_size")).cast("bigint"), blocks * max_repeats)
    filled = sources.filter("source_size > 0").select("key", blocks.alias("blocks"), quota.alias("quota"))
    before = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.select("*", F.coalesce(F.sum("quota").over(before), F.lit(0)).alias("first"),
                           F.sum("quota").over(Window.partitionBy()).alias("slots")).filter("quota > 0")
    runs = filled.withColumn("run", F.explode(F.sequence(F.lit(0), F.col("quota") - 1, F.lit(SLOTS_AT_ONCE))))
    # Given a number, Spark doesn't merge the partitions, whose few small rows each become many.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = runs.repartition(tasks, "key", "run").withColumn(
        "turn", F.explode(F.sequence("run", F.least(F.col("run") + SLOTS_AT_ONCE, "quota") - 1)))
    place = permuted(F.col("first") + F.col("turn"), F.col("slots"))
    return turns.withColumn("place", place).select(
        F.floor(F.col("place") / shard_slots).alias("shard"), (F.col("place") % shard_slots).alias("slot"), "key",
        permuted(F.col("turn") % F.col("blocks"), F.col("blocks"), F.col("key")).alias("block"))


def pieces(packed: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row for each document and block that it reaches into: block, skip (words of the document before) and words."""
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    cut = packed.filter("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    begins = F.greatest(F.col("block") * block_words, "start")
    ends = F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size"))
    return cut.withColumn("skip", begins - F.col("start")).withColumn("words", ends - begins)


def measured_sources(sized: DataFrame) -> DataFrame:
    """key, source_size, and weight: 1, 2, 3 and again from 1 by the source's code points, NULL last."""
    totals = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("key") == "", "key"))
    return totals.withColumn("weight", (place - 1) % 3 + 1)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, and how many of its shards hold the document.

    Each row also has the size and the target of the document's source.
    """
    checkpoint_root(spark)
    docs = read_documents(spark, base_dir)
    size = count_words(whole_text())
    sized = docs.select("doc_id", source_key(F.col("source")).alias("key"), size.alias("size"),
                        F.xxhash64("doc_id", "text").alias("row_hash")).checkpoint()
    sources = share_out(measured_sources(sized)).checkpoint()
    packed = pack(sized)
    uses = draw_slots(sources).groupBy("key", "block", "shard").agg(F.count("*").alias("uses")).hint("merge")  # as many rows as blocks
    each = ["key", "doc_id", "row_hash", "start", "size"]
    held = pieces(packed).join(uses, ["key", "block"], "left").groupBy(*each, "shard").agg(
        F.sum(F.col("words") * F.col("uses")).alias("taken"))
    taken = held.groupBy(*each).agg(F.coalesce(F.sum("taken"), F.lit(0)).alias("taken"), F.count("shard").alias("shards"))
    none = F.lit(0).cast("bigint")
    empty = sized.filter("size = 0").select("key", "doc_id", "size", none.alias("taken"), none.alias("shards"))
    rows = taken.select("key", "doc_id", "size", "taken", "shards").unionByName(empty).join(sources, "key")
    return rows.select("doc_id", "size", "source_size", "target", "taken", "shards")


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mix itself, in the columns of ``docs``: a row for each piece of a document in each slot that takes it.

    A piece keeps its document's columns but for text, its own words with the white space before
    them, and n_chars. Each shard is whole in one partition, shards follow each other in order, and
    the order of rows within a shard is that of its slots.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", source_key(F.col("source")).alias("key"), count_words(whole_text()).alias("size"),
                        F.xxhash64("doc_id", "text").alias("row_hash"))
    sources = share_out(measured_sources(sized)).checkpoint()
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_chars")])
    packed = pack(docs.select("doc_id", "text", source_key(F.col("source")).alias("key"), count_words(whole_text()).alias("size"),
                              F.xxhash64("doc_id", "text").alias("row_hash"), others.alias("others")))
    first = F.floor(F.col("start") / block_words)
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)

    def cut(words: Column) -> Column:
        def piece(block: Column) -> Column:
            begins = F.greatest(block * block_words - F.col("start"), F.lit(0))
            ends = F.least((block + 1) * block_words - F.col("start"), F.col("size"))
            own = F.slice(words, (begins + 1).cast("int"), (ends - begins).cast("int"))
            return F.struct(block.alias("block"), F.array_join(own, "").alias("text"))

        return F.transform(F.sequence(first, last), piece)

    words = F.regexp_extract_all("text", F.lit(f"[{BLANK}]*{WORD}"), F.lit(0))
    cuts = F.transform(F.array(words), cut)[0]  # the words are split once for all pieces
    rows = packed.filter("size > 0").select("key", "others", "start", F.explode(cuts).alias("piece"))
    rows = rows.select("key", "others", "start", F.col("piece.block").alias("block"), F.col("piece.text").alias("text"))
    slots = draw_slots(sources, block_words, shard_slots=shard_slots)
    filled = rows.join(slots.hint("merge"), ["key", "block"])
    filled = filled.repartitionByRange("shard").sortWithinPartitions("shard", "slot", "start")
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return filled.select(*[own.get(c, F.col("others")[c]).alias(c) for c in docs.columns])
