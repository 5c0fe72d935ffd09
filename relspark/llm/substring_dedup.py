"""Repeated passages by prefix-free parsing.

A rolling hash over 20 bytes triggers the ends of phrases: each string of 50 bytes belongs to the
smallest hash inside it, and neighbouring strings with the same one form a phrase, with the bytes they
reach over. Phrases overlap, so every 50-byte string lies within one phrase, and equal strings lie in
phrases with the same trigger wherever they occur. The corpus therefore reduces to a dictionary of
distinct phrases. A phrase that an earlier document holds whole needs no further look. Only where
different phrases share a trigger, at the ends of repeated passages, are the dictionary's suffixes put
in order and compared.

Documents are dealt to groups by ranges of their ids that hold about as much text. A group finds repeats among its own documents and
learns from the others only what earlier groups hold, so a passage that is in every document
is sent once a group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm.corpus import read_documents, ship_library, whole_text

LENGTH = 50
#: A document counts as one block and one more for each 4 KB, and a group has about this many: 5 MB of text at most, but for its last document.
GROUP_BLOCKS = 1250
BLOCK_BYTES = 4096
#: The most ranges that are cut by quantiles of the ids; beyond, each is divided evenly.
MOST_RANGES = 1024
BYTES_AT_ONCE = 1 << 20
MOST_STRINGS = LENGTH  # in a phrase, so that its first and last string cover it

FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                                  0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)]
SENT = "bucket long, part long, triggers binary, contents binary"
TOLD = "part long, seen binary, shared binary"


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * FACTORS[3]
    return x ^ x >> np.uint64(29)


def strings(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each 50-byte string: the trigger that it belongs to and a hash of its content."""
    hashes, size = {1: mixed(data.astype(np.uint64) + np.uint64(1))}, 1
    while size < 32:
        half = hashes[size]
        hashes[2 * size] = mixed(half[:-size] * FACTORS[0] + half[size:])
        size *= 2
    count = len(data) - LENGTH + 1
    content = mixed((hashes[32][:count] * FACTORS[1] + hashes[16][32:32 + count]) * FACTORS[2] + hashes[2][48:48 + count])
    least, reach = mixed(hashes[16][:len(data) - 19] * FACTORS[1] + hashes[4][16:]), 1
    while reach < 16:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[:count], least[15:15 + count]), content  # of 31 places in each string


def phrases(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The phrases of a text: place of the first string, trigger and content of each phrase, and contents of all strings."""
    firsts, triggers, wholes, contents = [], [], [], []
    for at in range(0, len(text) - LENGTH + 1, BYTES_AT_ONCE):
        trigger, content = strings(np.frombuffer(text[at:at + BYTES_AT_ONCE + LENGTH - 1], np.uint8))
        turns = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
        runs = np.diff(np.append(turns, len(trigger)))
        if runs.max() > MOST_STRINGS:
            turns = np.concatenate([np.arange(t, t + n, MOST_STRINGS) for t, n in zip(turns, runs)])
        last = np.append(turns[1:], len(trigger)) - 1
        firsts.append(turns + at)
        triggers.append(trigger[turns])
        wholes.append(mixed(content[turns] * FACTORS[4] + content[last] * FACTORS[5] + (last - turns).astype(np.uint64)))
        contents.append(content)
    if not firsts:
        none = np.empty(0, np.uint64)
        return none.astype(np.int64), none, none, none
    return tuple(map(np.concatenate, (firsts, triggers, wholes, contents)))


class Group:
    """The phrases of a group's documents, in ascending order of the documents' ids."""

    def __init__(self, docs: pd.DataFrame):
        docs = docs.sort_values("doc_id", kind="stable", na_position="last")
        self.ids = docs["doc_id"]
        self.rank = docs["place"].rank(method="dense").to_numpy(np.int64)
        self.texts = [t.encode() for t in docs["text"]]
        parsed = [phrases(t) for t in self.texts]
        self.doc = np.repeat(np.arange(len(parsed)), [len(p[0]) for p in parsed])
        self.first, self.trigger, self.whole = (np.concatenate([p[i] for p in parsed]) for i in range(3))
        self.content = [p[3] for p in parsed]
        sizes = [np.diff(np.append(p[0], len(p[3]))) for p in parsed]
        self.count = np.concatenate(sizes).astype(np.int64)
        _, at, own = np.unique(self.whole, return_index=True, return_inverse=True)
        self.again = self.rank[self.doc] > self.rank[self.doc[at]][own]  # an earlier document of the group has it
        self.distinct = at

    def open_strings(self, seen: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document, place, content and trigger of the strings in phrases that no earlier document holds whole but whose trigger is shared."""
        at = np.flatnonzero(~self.again & ~np.isin(self.whole, seen) & np.isin(self.whole, shared))
        doc = np.repeat(self.doc[at], self.count[at])
        offset = np.arange(len(doc)) - np.repeat(np.cumsum(self.count[at]) - self.count[at], self.count[at])
        place = np.repeat(self.first[at], self.count[at]) + offset
        starts = np.concatenate([[0], np.cumsum([len(c) for c in self.content])])
        return doc, place, np.concatenate(self.content)[starts[doc] + place], np.repeat(self.trigger[at], self.count[at])


def dealt(part: int, triggers: np.ndarray, contents: np.ndarray, buckets: int) -> pd.DataFrame:
    """Hashes packed into one row a bucket, by their trigger."""
    bucket = (triggers % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    cut = lambda x, kind: [y.astype(kind).tobytes() for y in np.split(x[order], starts[1:])] if len(found) else []
    return pd.DataFrame({"bucket": found, "part": part, "triggers": cut(triggers >> np.uint64(32), "<u4"), "contents": cut(contents, "<u8")})


def hashes(blobs: pd.Series, kind: str = "<u8") -> np.ndarray:
    return np.frombuffer(b"".join(blobs), kind)


def split_by_part(part: np.ndarray, contents: np.ndarray) -> dict[int, bytes]:
    """The contents of each group, packed."""
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    return dict(zip(found.tolist(), (x.tobytes() for x in np.split(contents[order], starts[1:]))))


def tell(sent: pd.DataFrame) -> pd.DataFrame:
    """What each group should know: its contents that earlier groups have, and its new ones whose trigger has others too.

    Groups of documents without an id have negative numbers. They all come last, and none is earlier than another.
    """
    sent = sent.iloc[np.argsort(sent["part"].to_numpy(np.int64).astype(np.uint64), kind="stable")]  # negative numbers last
    trigger, content = hashes(sent["triggers"], "<u4"), hashes(sent["contents"])
    if not len(trigger):  # strings, which only compare with their equals
        trigger = content.astype("<u4")
    part = np.repeat(sent["part"].to_numpy(np.int64), sent["contents"].map(len) // 8)
    place = np.where(part < 0, np.iinfo(np.int64).max, part)
    order = np.lexsort((content, trigger))  # stable, so earlier groups stay first
    trigger, content, part, place = trigger[order], content[order], part[order], place[order]
    new_trigger = np.append(True, trigger[1:] != trigger[:-1])
    new_content = new_trigger | np.append(True, content[1:] != content[:-1])
    kinds = np.add.reduceat(new_content, np.flatnonzero(new_trigger))[np.cumsum(new_trigger) - 1]
    new = place == place[new_content][np.cumsum(new_content) - 1]
    shared = new & (kinds > 1)
    seen, open_ones = split_by_part(part[~new], content[~new]), split_by_part(part[shared], content[shared])
    rows = [(p, seen.get(p, b""), open_ones.get(p, b"")) for p in sorted({*seen, *open_ones})]
    return pd.DataFrame(rows, columns=["part", "seen", "shared"])


def group_by_id(docs: DataFrame, doc_id: str, text: str) -> tuple[Column, int]:
    """The group of each document, ascending with its id, and the number of groups.

    Quantiles of the ids, each counted once a block of its text, bound the groups, so that ids may be spread
    and texts be long unevenly. Documents without an id are dealt out by their text, to groups with negative numbers.
    """
    blocks = (F.coalesce(F.octet_length(text), F.lit(0)) / BLOCK_BYTES).cast("int") + 1
    groups = -(-(docs.agg(F.sum(blocks)).first()[0] or 0) // GROUP_BLOCKS) or 1
    ranges = min(groups, MOST_RANGES)
    each = -(-groups // ranges)
    shares = [i / ranges for i in range(ranges + 1)]
    counted = docs.select(F.explode(F.array_repeat(doc_id, blocks)).alias("id"))
    bounds = sorted(set(counted.agg(F.percentile_approx("id", shares, 20 * ranges)).first()[0] or [0]))
    lows, highs = F.array(*map(F.lit, bounds[:-1] or bounds)), F.array(*map(F.lit, bounds[1:] or [bounds[0] + 1]))
    own = F.col(doc_id)
    nth = F.greatest(F.size(F.filter(lows, lambda low: low <= own)) - 1, F.lit(0))
    within = F.floor((own - lows[nth]) / (highs[nth] - lows[nth]) * each) if each > 1 else F.lit(0)
    within = F.least(F.greatest(within, F.lit(0)), F.lit(each - 1))
    part = F.when(own.isNull(), -1 - F.pmod(F.xxhash64(text), F.lit(groups))).otherwise(nth * each + within)
    return part.cast("bigint"), groups


def cut_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Remove from each document every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), and kept, the bytes that are
    left. NULL texts are empty. Documents without an id come after all others and repeat
    nothing of each other.
    """
    ship_library(docs.sparkSession)
    part, groups = group_by_id(docs, doc_id, text)
    buckets, last = max(8, groups // 4), F.lit((1 << 63) - 1)
    parts = docs.select(
        part.alias("part"), F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id), last).alias("place"), whole_text(text).alias("text"))

    def send_phrases(part: tuple, own: pd.DataFrame) -> pd.DataFrame:
        group = Group(own)
        return dealt(part[0], group.trigger[group.distinct], group.whole[group.distinct], buckets)

    def send_strings(part: tuple, own: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        if own.empty or told.empty:
            return dealt(part[0], np.empty(0, np.uint64), np.empty(0, np.uint64), buckets)
        _, _, content, trigger = Group(own).open_strings(hashes(told["seen"]), hashes(told["shared"]))
        content, at = np.unique(content, return_index=True)
        # Only strings in one bucket are compared. As triggers help to choose it, different strings with one hash rarely meet,
        # and the more rarely the more buckets a larger corpus has.
        return dealt(part[0], mixed(trigger[at] * FACTORS[0] + content), content, buckets).assign(triggers=b"")

    def cut(part: tuple, own: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        group = Group(own)
        phrase, string = told[told["level"] == 0], told[told["level"] == 1]
        seen, shared = hashes(phrase["seen"]), hashes(phrase["shared"])
        doc, place, content, _ = group.open_strings(seen, shared)
        _, at, which = np.unique(content, return_index=True, return_inverse=True)
        repeated = (group.rank[doc] > group.rank[doc[at]][which]) | np.isin(content, hashes(string["seen"]))
        whole = np.flatnonzero(group.again | np.isin(group.whole, seen))
        starts = np.concatenate([doc[repeated], group.doc[whole]]), np.concatenate([place[repeated], group.first[whole]])
        ends = np.concatenate([place[repeated] + LENGTH, group.first[whole] + group.count[whole] + LENGTH - 1])
        order = np.argsort(starts[0], kind="stable")
        bounds = np.searchsorted(starts[0][order], np.arange(len(group.texts) + 1))
        rows = []
        for i, data in enumerate(group.texts):
            own = order[bounds[i]:bounds[i + 1]]
            depth = np.bincount(starts[1][own], minlength=len(data) + 1) - np.bincount(ends[own], minlength=len(data) + 1)
            gone = np.cumsum(depth)[:len(data)] > 0
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) and gone[0]))
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if runs else data
            rows.append((len(data), int(gone.sum()), runs, kept))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        return out.assign(doc_id=group.ids.astype("Int64").to_numpy())

    by_part = parts.groupBy("part")
    told = by_part.applyInPandas(send_phrases, SENT).groupBy("bucket").applyInPandas(tell, TOLD)
    open_told = by_part.cogroup(told.groupBy("part")).applyInPandas(send_strings, SENT).groupBy("bucket").applyInPandas(tell, TOLD)
    every = told.withColumn("level", F.lit(0)).unionByName(open_told.withColumn("level", F.lit(1)))
    return by_part.cogroup(every.groupBy("part")).applyInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def cut_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    cuts = cut_repeats(read_documents(spark, base_dir))
    return cuts.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
