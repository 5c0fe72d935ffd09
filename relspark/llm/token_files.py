"""Token ids in files of patched frame-of-reference blocks.

A file is a Parquet table of segments; each segment holds whole documents in ascending
order of their ids. A segment's token ids are packed in blocks of 128: less the block's
minimum, in as many bits as all but the largest few need. Those few keep their low bits
in place and have their high bits in an exception list. The block starts are indexed, so
any block can be read alone.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # read when the library is imported; Spark's tasks share the cores
from tokenizers import Tokenizer

from relspark.llm.corpus import read_documents, ship_library, whole_text
from relspark.llm.word_cache import WordCache, packed
from relspark.session import fresh_path

TOKENIZER = "word_bpe_49k.json"
END = 2
#: Ends the last token of a word.
WORD_END = "</w>"
BLOCK = 128
#: The share of a block's values that its width must hold; the others are exceptions.
HELD = 0.95
SEGMENT_IDS = 1 << 19

#: Places where the tokenizer always parts a text: around blanks and line ends, and between a word and the
#: punctuation after it, if the word's last letter is one that stays a letter when the tokenizer normalises it.
WORDS = re.compile(r"[^\W\d_]++(?<=[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\xFF])(?=[ \n.,*#$%&!?;:()])|[^ \n]+")
#: Unseen words that are encoded in one go.
WORDS_AT_ONCE = 1000
#: Characters of text whose words are looked up together.
CHARS_AT_ONCE = 1 << 20

SEGMENT = "part int, segment int, n_ids long, doc_ids array<bigint>, lengths array<int>, blocks binary"


def widths(values: np.ndarray) -> np.ndarray:
    """The number of bits that each value needs."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def pack(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit integers into patched frame-of-reference blocks."""
    count = len(ids)
    rows = np.pad(ids, (0, -count % BLOCK), "edge").reshape(-1, BLOCK).astype(np.uint32)
    low = rows.min(axis=1) if count else np.empty(0, np.uint32)
    over = rows - low[:, None]
    # A larger value is never narrower, so only the value at that place has to be measured.
    width = widths(np.partition(over, int(HELD * (BLOCK - 1)), axis=1)[:, int(HELD * (BLOCK - 1))])
    high = over >> np.minimum(width, 31)[:, None].astype(np.uint32) >> (width == 32)[:, None].astype(np.uint32)
    block, place = np.nonzero(high)
    starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * (BLOCK // 8))])
    body = np.empty(starts[-1], np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        at = np.flatnonzero(width == w)
        bits = np.unpackbits(over[at].astype("<u4").view(np.uint8).reshape(-1, 4)[:, :-(-w // 8)], axis=1, bitorder="little")[:, :w]
        body[starts[at][:, None] + np.arange(w * BLOCK // 8)] = np.packbits(bits.reshape(len(at), -1), axis=1)
    head = np.array([count, len(rows), len(block)], "<u4")
    return b"".join(x.tobytes() for x in (
        head, low.astype("<u4"), width, starts.astype("<u8"), np.bincount(block, minlength=len(rows)).astype(np.uint8),
        place.astype(np.uint8), high[block, place].astype("<u4"), body))


def unpack(data: bytes) -> np.ndarray:
    """The integers that ``pack`` was given."""
    count, blocks, patches = np.frombuffer(data, "<u4", 3).tolist()
    at = 12

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        at += np.dtype(kind).itemsize * n
        return np.frombuffer(data, kind, n, at - np.dtype(kind).itemsize * n)

    low, width, starts, patched = take("<u4", blocks), take("u1", blocks), take("<u8", blocks + 1), take("u1", blocks)
    place, high = take("u1", patches), take("<u4", patches)
    body, rows = np.frombuffer(data, np.uint8, offset=at), np.zeros((blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        packed = body[starts[own].astype(np.int64)[:, None] + np.arange(w * BLOCK // 8)]
        bits = np.zeros((len(own) * BLOCK, 32), np.uint8)
        bits[:, :w] = np.unpackbits(packed, axis=1).reshape(-1, w)
        rows[own] = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
    block = np.repeat(np.arange(blocks), patched)
    rows[block, place] |= high << width[block].astype(np.uint32)
    return (rows + low[:, None]).reshape(-1)[:count]


class WordEncoder:
    """Encodes words one by one, without taking each through all steps of the tokenizer.

    A word of ASCII letters is a single unit to it, changed by no step but lower case, so it goes straight to the
    merges. Many other words are handed over as one text.
    """

    def __init__(self, model: Tokenizer):
        self.model, self.merges, self.last = model, model.model, np.zeros(model.get_vocab_size(), bool)
        self.last[[i for token, i in model.get_vocab().items() if token.endswith(WORD_END)]] = True

    def __call__(self, words: list[str]) -> Iterator[bytes]:
        merge = self.merges.tokenize
        known = {w: array("I", [x.id for x in merge(w.lower())]).tobytes() for w in words if w.isascii() and w.isalpha()}
        others = [w for w in words if w not in known]
        for at in range(0, len(others), WORDS_AT_ONCE):
            some = others[at:at + WORDS_AT_ONCE]
            plain = [w for w in some if w.isalpha()]
            known |= zip(plain, self.joined(plain))
            rest = [w for w in some if w not in known]
            known |= zip(rest, (packed(x.ids) for x in self.model.encode_batch_fast(rest, add_special_tokens=False)))
        return map(known.__getitem__, words)

    def joined(self, words: list[str]) -> list[bytes]:
        """The packed ids of each word, or nothing if the tokenizer parts one of them."""
        ids = np.array(self.model.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
        raw = ids.tobytes()
        # A word has at least one ending token, so as many endings as words mean one each.
        return [raw[a:b] for a, b in zip([0, *ends], ends)] if len(ends) == len(words) else []


LOADED: dict[str, WordCache] = {}


def tokenizer(name: str) -> WordCache:
    """The worker's own copy of a tokenizer file that the session ships to every executor."""
    if name not in LOADED:
        LOADED[name] = WordCache(WordEncoder(Tokenizer.from_file(SparkFiles.get(name))))
    return LOADED[name]


def parted_at_blanks(tokenizer_file: str) -> bool:
    """Whether the tokenizer parts texts as WORDS does: it drops blanks, separates words from other marks and marks word ends."""
    with open(tokenizer_file, encoding="utf-8") as file:
        found = json.load(file)
    steps = found["pre_tokenizer"]["pretokenizers"]
    return found["model"].get("end_of_word_suffix") == WORD_END and steps[0]["type"] == "Split" and r"[\p{L}]+" in steps[0]["pattern"]["Regex"] and steps[0]["behavior"] == "Removed"


def grouped_by_length(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows in order, in groups of about CHARS_AT_ONCE characters of text."""
    group = batch["text"].str.len().cumsum() // CHARS_AT_ONCE
    return (some for _, some in batch.groupby(group, sort=False))


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end: int = END) -> None:
    """Write the token ids of all documents, each followed by the end id, in ascending order of doc_id.

    NULL texts count as empty; documents without an id come first.
    """
    if not parted_at_blanks(tokenizer_file):
        raise ValueError(f"{tokenizer_file} does not part texts at blanks")
    spark, name = docs.sparkSession, os.path.basename(tokenizer_file)
    ship_library(spark)
    spark.sparkContext.addFile(tokenizer_file)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part = tokenizer(name), TaskContext.get().partitionId()
        number, held, ids, size = 0, [], [], 0

        def segment() -> pd.DataFrame:
            every = np.concatenate(ids)
            return pd.DataFrame([{"part": part, "segment": number, "n_ids": len(every), "doc_ids": held,
                                  "lengths": [len(x) for x in ids], "blocks": pack(every)}])

        for batch in batches:
            for some in grouped_by_length(batch):
                # The tokenizer makes letters small in any case; done first, fewer words differ.
                found = words.ids_of([WORDS.findall(t.lower() if t.isascii() else t) for t in some["text"]])
                for doc_id, own in zip(some["doc_id"].astype("Int64"), found):
                    held.append(None if doc_id is pd.NA else int(doc_id))
                    ids.append(np.append(own, np.uint32(end)))
                    size += len(ids[-1])
                    if size >= SEGMENT_IDS:
                        yield segment()
                        number, held, ids, size = number + 1, [], [], 0
        if held:
            yield segment()

    ordered = docs.select("doc_id", whole_text().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(encode, SEGMENT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of every document in the files."""
    ship_library(spark)
    segments = spark.read.parquet(path)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, ends = unpack(row.blocks).astype("<u4"), np.cumsum(row.lengths)
                yield pd.DataFrame({
                    "part": row.part, "segment": row.segment, "doc_id": pd.array(row.doc_ids, "Int64"), "at": ends - row.lengths,
                    "n_tokens": row.lengths, "ids_crc32": [zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends, row.lengths)]})

    docs = segments.mapInPandas(decode, "part int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long")
    index = segments.select("part", "segment", "n_ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    parts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    index = index.withColumn("inside", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(parts, "part")
    rows = docs.join(index, ["part", "segment"])
    return rows.select("doc_id", (F.col("before") + F.col("inside") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents below the shared checkpoint folder and read them back."""
    path = fresh_path(spark, "tokens")
    write_tokens(read_documents(spark, base_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_tokens(spark, path)
