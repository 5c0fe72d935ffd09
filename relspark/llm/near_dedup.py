"""Near duplicates: SimHash fingerprints linked by covering locality-sensitive hashing.

Every bit position gets a vector of radius + 1 bits. Each nonzero vector v gives one
mask, which keeps the positions whose vector has an odd product with v. The positions
where a pair differs, at most ``radius`` of them, can't span all radius + 1 dimensions,
so some v is orthogonal to them all and its mask hides every difference: the pair
collides in that table, with certainty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm.components import grouped
from relspark.llm.corpus import read_documents, ship_library, whole_text
from relspark.llm.exact_dedup import free_name, row_hash
from relspark.llm.hamming import hex_digits, signed
from relspark.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
HASHES_AT_ONCE = 1 << 16


def covering_masks(order: list[int], radius: int) -> list[int]:
    """Masks such that any ``radius`` bits are all hidden by some mask."""
    vectors = (1 << radius + 1) - 1
    given = [(p, 1 + i % vectors) for i, p in enumerate(order)]
    return [sum(1 << p for p, m in given if (m & v).bit_count() & 1) for v in range(1, vectors + 1)]


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set when it is set in over half of the shingles' hashes; 0 for a text without words.

    A-Z are lower-cased; words are split at ASCII white space; a text shorter than a
    shingle is hashed as a whole.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = list(zip(starts, ends[shingle_words - 1:])) or [(0, len(joined))]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in spans[at:at + HASHES_AT_ONCE]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(spans), bitorder="little").view("<u8")[0])


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, text: str = "text",
                doc_id: str = "doc_id") -> DataFrame:
    """doc_id, row_hash, fingerprint (bigint), root and component_id of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; the component
    is the smallest doc_id reachable over links; its root is one of its fingerprints. NULL counts as the empty text.
    """
    checkpoint_root(docs.sparkSession)
    ship_library(docs.sparkSession)

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: signed(fingerprint(t, shingle_words))).astype("int64")

    rows = docs.select(F.col(doc_id).alias("doc_id"), row_hash(docs).alias("row_hash"),
                       prints(whole_text(text)).alias("fingerprint")).checkpoint()
    return grouped(rows, max_bits, covering_masks)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, fingerprint (hex) and component_id of every document."""
    groups = near_groups(read_documents(spark, base_dir))
    return groups.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; all columns as they are.

    In a group without any id, one of the documents stays, the same one in every run.
    """
    groups = near_groups(docs)
    nameless = groups.filter("component_id IS NULL").groupBy("root").agg(F.min("row_hash").alias("stays"))
    others = groups.filter("component_id IS NULL").join(nameless, "root").filter("row_hash <> stays")
    dropped = groups.filter("component_id IS NOT NULL AND NOT doc_id <=> component_id").select("row_hash").union(others.select("row_hash"))
    row = free_name(docs, "_row_hash")
    return docs.withColumn(row, row_hash(docs)).join(dropped.withColumnRenamed("row_hash", row), row, "left_anti").drop(row)
