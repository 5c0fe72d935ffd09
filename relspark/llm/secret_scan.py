"""Secret scans that judge candidates by who else has them.

Patterns find candidates: values assigned to telling names, access keys, long hex
strings, and other long strings of mixed letters and digits. A hash of each value is
counted over the whole corpus by the distinct texts and the sources (the owners) that hold
it. A value that several owners hold in texts of their own, or that very many texts hold, is
an example that people copy; any other looks live. Copies of one text count once, whoever has
them. Values without a telling name or form are reported only if they look live.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm.corpus import read_documents, whole_text
from relspark.llm.exact_dedup import row_hash
from relspark.session import checkpoint_root

#: Kind: its pattern, the group that holds the value, the value's least length.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "mixed": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}", 0, 20),
}
#: Kinds that are reported whoever holds them.
TELLING = ("assign", "access", "hex")
#: A value with more owners than this is an example, unless one of them has all texts that hold it.
LIVE_OWNERS = 1
#: A value in more distinct texts than this is an example, whoever owns them.
LIVE_TEXTS = 10

#: States of a running sum that are copied at most for each item.
BLOCK = 64

SPANS = "array<struct<start: int, rank: int, kind: string, end: int, secret: string>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is named, even within loops."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each item. ``step`` takes the state before and the item.

    States are gathered in blocks, as adding to one long array would copy it for each item.
    """
    def block(done: Column, some: Column) -> Column:
        last = F.when(F.size(done) > 0, F.element_at(F.element_at(done, -1), -1)).otherwise(first)
        # Each block starts with the state before it, which is left out in the end.
        return F.concat(done, F.array(F.aggregate(some, F.array(last), lambda states, x: F.concat(
            states, F.array(step(F.element_at(states, -1), x))))))

    def states(items: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), lambda b: F.slice(items, b * BLOCK + 1, BLOCK))
        none = F.filter(F.array(F.array(first)), lambda x: F.lit(False))
        return F.when(F.size(items) > 0, F.flatten(F.transform(F.aggregate(blocks, none, block), lambda x: F.slice(x, 2, BLOCK))))

    return let(items, states)


def spans(text: Column, kind: str) -> Column:
    """The matches of one kind with their places, in code points, and a hash of each value.

    What lies between the matches gives their places.
    """
    pattern, group, least = PATTERNS[kind]
    found = F.arrays_zip(
        F.transform(F.split(text, pattern), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    ends = lambda matches: running(F.transform(matches, lambda x: x["gap"] + x["size"]), F.lit(0), lambda end, x: end + x)
    matches = let(F.filter(found, lambda x: x["size"].isNotNull()), lambda x: F.arrays_zip(x.alias("match"), ends(x).alias("end")))
    placed = F.filter(matches, lambda x: F.length(x["match"]["value"]) >= least)
    every = F.transform(placed, lambda x: F.struct(
        (x["end"] - x["match"]["size"]).alias("start"), F.lit(list(PATTERNS).index(kind)).alias("rank"), F.lit(kind).alias("kind"),
        x["end"].alias("end"), F.sha2(x["match"]["value"], 256).alias("secret")))
    return F.when(text.rlike(pattern), every.cast(SPANS)).otherwise(F.array().cast(SPANS))


def apart(found: Column, base: Column) -> Column:
    """The spans of ``found`` that overlap none of ``base``, found in two passes in order of place."""
    own = lambda x: ~x["kind"].isin(*TELLING)
    state = lambda edge, hidden, span: F.struct(edge.alias("edge"), hidden.alias("hidden"), span.alias("span"))

    def forward(before: Column, x: Column) -> Column:
        """``edge`` is how far the base spans reach so far."""
        return state(F.when(own(x), before["edge"]).otherwise(F.greatest(before["edge"], x["end"])), own(x) & (before["edge"] > x["start"]), x)

    def backward(after: Column, x: Column) -> Column:
        """``edge`` is where the next base span starts."""
        span = x["span"]
        return state(F.when(own(span), after["edge"]).otherwise(span["start"]), x["hidden"] | own(span) & (after["edge"] < span["end"]), span)

    nowhere = F.lit(None).cast(SPANS.removeprefix("array<").removesuffix(">"))
    there = running(F.array_sort(F.concat(base, found)), state(F.lit(0), F.lit(False), nowhere), forward)
    back = running(F.reverse(there), state(F.lit((1 << 31) - 1), F.lit(False), nowhere), backward)
    return F.transform(F.filter(back, lambda x: own(x["span"]) & ~x["hidden"]), lambda x: x["span"])


def listed(found: Column) -> Column:
    """kind:start:end of each span by place, joined by commas."""
    return F.array_join(F.transform(F.array_sort(found), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def live_secrets(held: DataFrame, live_owners: int = LIVE_OWNERS, live_texts: int = LIVE_TEXTS) -> DataFrame:
    """The secrets that look live. ``held`` has secret, owner and text_hash, a row for each place."""
    held = held.groupBy("secret", "owner", "text_hash").agg(F.count("*").alias("places"))
    owners = held.groupBy("secret", "owner").agg(F.count("*").alias("own"))
    owners = owners.groupBy("secret").agg(F.count("*").alias("owners"), F.max("own").alias("most"))
    texts = held.groupBy("secret", "text_hash").agg(F.count("*").alias("copies"))
    texts = texts.groupBy("secret").agg(F.count("*").alias("texts"))
    specific = (F.col("owners") <= live_owners) | (F.col("most") == F.col("texts"))
    return owners.join(texts, "secret").filter(specific & (F.col("texts") <= live_texts)).select("secret")


def scan_secrets(docs: DataFrame, live_owners: int = LIVE_OWNERS, live_texts: int = LIVE_TEXTS) -> DataFrame:
    """One row per document: the number of spans of each telling kind, all spans, and how many look live.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the telling spans as listed), spans and
    n_live. A document's source is its owner; NULL is an owner like any other. NULL texts are empty.
    """
    checkpoint_root(docs.sparkSession)
    text = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("owner"),
                       row_hash(docs).alias("row_hash"), whole_text().alias("text"))
    found = text.select("doc_id", "owner", "row_hash", F.xxhash64("text").alias("text_hash"), *[spans(F.col("text"), k).alias(k) for k in PATTERNS]).checkpoint()
    every = found.select("row_hash", "owner", "text_hash", F.explode(F.concat(*PATTERNS)).alias("span"))
    every = every.withColumn("secret", F.col("span.secret"))
    live = every.join(live_secrets(every, live_owners, live_texts), "secret")
    live = live.groupBy("row_hash").agg(F.collect_set("span").alias("live"))
    judged = found.join(live, "row_hash", "left").withColumn("live", F.coalesce("live", F.array().cast(SPANS)))
    base = F.concat(*TELLING)
    others = F.filter("live", lambda x: ~x["kind"].isin(*TELLING))
    added = F.when(F.size(others) > 0, apart(others, base)).otherwise(F.array().cast(SPANS))
    n_live = F.size(F.filter("live", lambda x: x["kind"].isin(*TELLING))) + F.size(added)
    return judged.select(
        "doc_id", *[F.size(k).cast("bigint").alias(f"n_{k}") for k in TELLING], F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.concat(base, added)).alias("spans"), n_live.cast("bigint").alias("n_live"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets in every document."""
    return scan_secrets(read_documents(spark, base_dir))
