"""SentencePiece encoding and decoding by weighted finite-state transducers.

A model compiles into three transducers: the normaliser, which marks blanks and puts
one before the text; the pieces, each an arc over its characters; and the byte
fallback for characters without a piece. Composed with a text they form a lattice of
all its segmentations. A state remembers the piece that led to it, and an arc to the
next piece weighs 0 when the model's merge rule would leave the two pieces apart, and
infinity when it would join or recut them. Exactly one path of finite weight is left,
and it is the tropical shortest path: the model's own encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from relspark.llm.corpus import read_documents, ship_library
from relspark.llm.word_cache import WordCache, packed

MODEL = "piece_bpe_32k.model"
BLANK_MARK = "▁"
#: Blanks lead their word: no piece holds a blank after another character, so no arc crosses such a place.
WORDS = re.compile(f"{BLANK_MARK}*[^{BLANK_MARK}]+|{BLANK_MARK}+")
#: Most models' pieces don't mix letters, digits and other characters either.
RUNS = re.compile(rf"{BLANK_MARK}*(?:[^\W\d_]+|\d|_+|[^\w{BLANK_MARK}]+)|{BLANK_MARK}+")
STABLE_PAIRS = 300_000
#: Blanks, wide and joined letters and marks that the usual normalisers change.
NORMALISED = " Ａ  ﬁ ½ É e\u0301 "
#: Texts that a worker holds with their ids at a time.
TEXTS_AT_ONCE = 256


class PieceTransducer:
    """The compiled transducers of one model; the model is one of byte-pair pieces with byte fallback."""

    def __init__(self, pieces: list[str], scores: list[float], bytes_from: int, special: set[int]):
        fallback = range(bytes_from, bytes_from + 256)
        self.pieces, self.bytes_from = pieces, bytes_from
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special and i not in fallback}
        self.score = {p: scores[i] for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids), default=1)
        self.output = [b"" if i in special else bytes([i - bytes_from]) if i in fallback
                       else p.replace(BLANK_MARK, " ").encode() for i, p in enumerate(pieces)]
        mixed = [re.escape(p) for p in self.ids if RUNS.findall(p) != [p]]
        self.mixed = re.compile("|".join(mixed) or r"(?!)")
        self.stable: dict[tuple[str, str], bool] = {}
        self.words = WordCache(lambda words: (packed(self.segment(w)) for w in words))

    @classmethod
    def load(cls, model_file: str) -> PieceTransducer:
        model = SentencePieceProcessor(model_file=model_file)
        if model.normalize(NORMALISED) != BLANK_MARK + NORMALISED.replace(" ", BLANK_MARK):
            raise ValueError("only models that leave texts as they are, but for a blank in front, can be compiled")
        every = range(model.get_piece_size())
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        return cls([model.id_to_piece(i) for i in every], [model.get_score(i) for i in every],
                   next(i for i in every if model.is_byte(i)), special)

    def merged(self, text: str) -> list[str]:
        """The merge rule on a short text: join the neighbours with the best joint piece, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            joint = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joint)
            if best == -np.inf:
                break
            at = joint.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def finite(self, before: str, piece: str) -> bool:
        """Whether the arc from one piece to the next has weight 0; before the first piece stands ''."""
        if len(self.stable) >= STABLE_PAIRS:
            self.stable.clear()
        apart = self.stable[before, piece] = self.merged(before + piece) == [p for p in (before, piece) if p]
        return apart

    def segment(self, word: str) -> list[int]:
        """The ids on the shortest path through the lattice of one word.

        Searches depth first, longest arcs first. A place is reached over finite arcs in one way
        only, so one from which the search had to turn back is never entered again.
        """
        known, stable = self.ids, self.stable
        path, dead, at, most, last = [], set(), 0, self.longest, len(word)
        while at < last:
            before = path[-1] if path else ""
            for end in range(min(last, at + most), at, -1):
                piece = word[at:end]
                if (piece in known or end == at + 1) and end not in dead:
                    finite = stable.get((before, piece))
                    if finite or finite is None and self.finite(before, piece):
                        path.append(piece)
                        at, most = end, self.longest
                        break
            else:
                dead.add(at)
                most = len(path[-1]) - 1
                at -= len(path.pop())
        return [i for piece in path for i in self.emitted(piece)]

    def emitted(self, piece: str) -> list[int]:
        """The piece's id, or those of its bytes where the model lacks it."""
        return [self.ids[piece]] if piece in self.ids else [self.bytes_from + b for b in piece.encode()]

    def encode(self, text: str) -> np.ndarray:
        marked = BLANK_MARK + text.replace(" ", BLANK_MARK) if text else ""
        return self.words.ids((WORDS if self.mixed.search(marked) else RUNS).findall(marked))

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids without the blank that encoding puts first; broken bytes become U+FFFD."""
        return b"".join(map(self.output.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


LOADED: dict[str, PieceTransducer] = {}


def transducer(model: str) -> PieceTransducer:
    """The worker's own compiled copy of a model file that the session ships to every executor."""
    if model not in LOADED:
        LOADED[model] = PieceTransducer.load(SparkFiles.get(model))
    return LOADED[model]


def encode_pieces(texts: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ids (array of int) and decoded, the text read back from the ids, to every row.

    NULL counts as the empty text, which has no ids. Decoding gives the text back, but for
    U+2581, which the model uses for blanks.
    """
    ship_library(texts.sparkSession)
    texts.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    at = texts.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = transducer(name)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(first, TEXTS_AT_ONCE)
                ids = [model.encode(t or "").astype(np.int32) for t in some.column(at).to_pylist()]
                more = pa.array(ids, pa.list_(pa.int32())), pa.array([model.decode(i) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*some.columns, *more], [*some.schema.names, "ids", "decoded"])

    return texts.mapInArrow(run, T.StructType([*texts.schema.fields]).add("ids", T.ArrayType(T.IntegerType())).add("decoded", T.StringType()))


def piece_ids(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, n_pieces, ids, and whether decoding them gives back the text, for every document."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    coded = encode_pieces(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), model_file)
    same = F.col("decoded") == F.translate("text", BLANK_MARK, " ")
    return coded.select("doc_id", F.size("ids").alias("n_pieces"), same.alias("restored"), "ids")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return piece_ids(read_documents(spark, base_dir))
