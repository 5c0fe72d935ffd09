"""Document fingerprints: SimHash over weighted terms, searched through permuted block tables.

Each distinct word and pair of neighbouring words votes with its hash: for every bit, up
if it is set, else down, weighted by how often the term occurs. The signs of the sums are
the fingerprint, so texts that share most of their terms share most of their bits.

To find close fingerprints, the bits are divided into radius + 2 blocks. Two fingerprints
within the radius differ in at most ``radius`` blocks and so agree on two; each table
moves one choice of two blocks to the front and gathers what agrees there.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relspark.llm.components import grouped
from relspark.llm.corpus import ship_library, whole_text
from relspark.llm.hamming import hex_digits, signed
from relspark.session import checkpoint_root

RADIUS = 3
WORDS_AT_ONCE = 1 << 16
PAIR = np.uint64(0x9E3779B97F4A7C15)  # an odd factor, so that a pair's hash depends on its order


def block_masks(order: list[int], radius: int) -> list[int]:
    """The kept bits of each table: two of the radius + 2 blocks into which the bits are divided."""
    blocks = [sum(1 << int(p) for p in part) for part in np.array_split(order, radius + 2)]
    return [a | b for a, b in combinations(blocks, 2)]


def term_hashes(words: list[bytes]) -> np.ndarray:
    """The hashes of the words and of each pair of neighbours."""
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    pairs = single[:-1] * PAIR ^ single[1:]
    return np.concatenate([single, (pairs ^ pairs >> np.uint64(31)) * PAIR])


def simhash(text: str) -> int:
    """The 64-bit fingerprint of a text; 0 for one without words."""
    words = text.encode().split()
    if not words:
        return 0
    terms, counts = np.unique(term_hashes(words), return_counts=True)
    weights, votes = (1 + np.log(counts)).astype(np.float32), np.zeros(64, np.float64)
    for at in range(0, len(terms), WORDS_AT_ONCE):
        some = terms[at:at + WORDS_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += weights[at:at + WORDS_AT_ONCE] @ np.unpackbits(some, axis=1, bitorder="little").astype(np.float32)
    return int(np.packbits(2 * votes > weights.sum(dtype=np.float64), bitorder="little").view("<u8")[0])


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text, as bigint."""

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: signed(simhash(t))).astype("int64")

    return prints(text)


def likeness(a: Column, b: Column) -> Column:
    """The share of bits on which two fingerprints agree."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def compare_revisions(revisions: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Fingerprint documents and their revised texts, and group the documents whose fingerprints are close.

    ``revisions`` has doc_id, text, edited and next_id, the document to compare with. Returns doc_id,
    n_chars, edited_sha256, both fingerprints in hex, near_edited and near_next (NULL where there is
    no such document), and group_id: the smallest doc_id reachable over fingerprints within the
    radius. NULL texts count as empty.
    """
    checkpoint_root(revisions.sparkSession)
    ship_library(revisions.sparkSession)
    prints = revisions.select(
        "doc_id", "next_id", F.length(whole_text()).cast("bigint").alias("n_chars"),
        F.sha2(whole_text("edited"), 256).alias("edited_sha256"), fingerprint(whole_text()).alias("fingerprint"),
        fingerprint(whole_text("edited")).alias("edited")).checkpoint()
    following = prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next"))
    rows = grouped(prints, radius, block_masks).join(following, "next_id", "left")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", hex_digits(F.col("fingerprint")).alias("fingerprint"),
        hex_digits(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"), F.col("component_id").alias("group_id"))
