import os
import random
from functools import partial

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from relspark.llm import mixing
from relspark.llm.chat import canonical_turns, format_chats, read_loss_text, read_turns
from relspark.llm.language import UNKNOWN, held_out, identify, keep_identified, learn_profiles
from relspark.llm.mixing import count_words, draw_slots, measured_sources, mix, mixed_documents, share_out, source_key
from relspark.llm.secret_scan import scan_secrets
from relspark.llm.sentence_pieces import MODEL, PieceTransducer, encode_pieces
from relspark.llm.token_files import TOKENIZER, WORDS, WordEncoder, pack, read_tokens, unpack, write_tokens
from relspark.llm.word_cache import LONGEST, WordCache
from relspark.session import fresh_path
from tests.llm import brute

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, MODEL)


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=400))
def test_blocks_give_back_what_was_packed(values):
    ids = np.array(values, np.uint32)
    assert np.array_equal(unpack(pack(ids)), ids)


def test_token_files_hold_every_document_in_order(spark, docs, rows):
    path = fresh_path(spark, "tokens")
    write_tokens(docs, path, os.path.join(FOLDER, TOKENIZER))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_tokens(spark, path).collect()}
    assert got == brute.token_table(rows, Tokenizer.from_file(os.path.join(FOLDER, TOKENIZER)))


ODD_LETTERS = ["a", "B", "é", "İ", "Σ", "(", ".", " ", "\n", "'s", "7", "½", "ﬁ", "漢", "か\u3099", "\u0958", "e\u0301", "\u0338", "<", "\xa0", "_", "ǅ"]


def test_words_are_encoded_as_in_their_text():
    """Random texts of letters that change when a tokenizer normalises them, and a cache that starts afresh many times."""
    model, rng = Tokenizer.from_file(os.path.join(FOLDER, TOKENIZER)), random.Random(1)
    words = WordCache(WordEncoder(model), limit=2000)
    texts = ["".join(rng.choices(ODD_LETTERS, k=rng.randrange(12))) for _ in range(20_000)] + ["漢字" * 500, "İ(", "word " * 3000]
    for text, want in zip(texts, model.encode_batch(texts, add_special_tokens=False)):
        assert words.ids(WORDS.findall(text)).tolist() == want.ids
    assert max(map(len, words.known)) <= LONGEST


def test_models_that_change_texts_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2
    model = sentencepiece_model_pb2.ModelProto()
    with open(PIECES, "rb") as file:
        model.ParseFromString(file.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="leave texts as they are"):
        PieceTransducer.load(str(tmp_path / "other.model"))


def test_texts_without_letters_have_no_language(docs):
    profiles = learn_profiles(docs)
    assert [profiles.predict(t)[0] for t in ("½", "① ②", "12 34", "", None)] == [UNKNOWN] * 5
    assert profiles.predict("½ the and whing")[0] == "en"


@pytest.fixture(scope="module")
def pieces():
    return PieceTransducer.load(PIECES), SentencePieceProcessor(model_file=PIECES)


@given(text=st.text() | st.text("ab the\n'.,0 é▁²"))
def test_pieces_are_the_models_own(pieces, text):
    transducer, model = pieces
    ids = transducer.encode(text)
    assert ids.tolist() == model.encode(text)
    assert transducer.decode(ids) == text.replace("▁", " ")


def test_pieces_keep_other_columns(docs, rows):
    got = {r.doc_id: r for r in encode_pieces(docs, PIECES).collect()}
    assert all(got[d["doc_id"]].decoded == (d["text"] or "").replace("▁", " ") for d in rows)
    assert all(got[d["doc_id"]].source == d["source"] for d in rows)


def test_languages_of_held_out_documents(docs):
    profiles = learn_profiles(docs.filter(~held_out()))
    found = docs.filter(held_out()).select("lang", "text", identify(docs["text"], profiles).alias("found")).collect()
    words = [r for r in found if r.lang and r.text and len(r.text) > 60]
    assert words and all(r.found.lang == r.lang for r in words)
    assert all(r.found.lang == UNKNOWN for r in found if not any(c.isalpha() for c in r.text or ""))
    kept = {r.doc_id for r in keep_identified(docs).collect()}
    assert kept >= {r.doc_id for r in docs.collect() if r.lang and r.text and len(r.text) > 60}


def test_texts_without_any_labels_are_kept(docs, rows):
    kept = keep_identified(docs.withColumn("lang", F.lit(None).cast("string")))
    assert sorted(r.doc_id for r in kept.collect()) == [d["doc_id"] for d in rows if any(c.isalpha() for c in d["text"] or "")]


def test_secrets_have_places_and_owners(spark):
    """All keys here are made up for the test."""
    own, example = "Zx81" * 6, "AKIA" + "EXAMPLE9" * 3
    texts = [(0, f'é token = "abc123456" {own}', "a"), (1, f"key {example}", "a"), (2, f"{example} password: 12345", "b"),
             (3, None, None), (4, "token=token:abcdefgh", "b"), (5, "0123456789abcdef" * 2, None), (6, "x" * 30, "b")]
    got = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()}
    for i, text, _ in texts:
        want = brute.telling_secrets(text or "")
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(s[2] == k for s in want) for k in brute.SECRETS)
        assert got[i].base_sha256 == brute.sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in want))
    assert got[0].spans == "assign:2:20,mixed:22:46"
    assert (got[1].n_live, got[2].n_live, got[5].n_live) == (0, 0, 1)


def test_secrets_are_judged_by_texts_and_owners(spark):
    """All keys here are made up for the test."""
    example, copied, shared, own = "Ex4mple9" * 3, "C0pied7x" * 3, "Sh4red5y" * 3, "0wn3rs6z" * 3
    texts = [(f"page {i} {example}", "a") for i in range(50)]
    texts += [(f"one {copied}", "a"), (f"one {copied}", "b"), (f"two {copied}", "b")]
    texts += [(f"one {shared}", "a"), (f"two {shared}", "b"), (f"one {own}", "a"), (f"two {own}", "a")]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    live = {r.doc_id: r.n_live for r in scan_secrets(docs).collect()}
    assert [live[i] for i in range(len(texts))] == [0] * 50 + [1, 1, 1] + [0, 0] + [1, 1]


def test_mix_meets_its_targets(docs, rows):
    sizes, weights = {"a": 900, "b": 50, "c": 1000, "": 10}, {"a": 1, "b": 9, "c": 2, "": 3}
    sources = docs.sparkSession.createDataFrame([(k, sizes[k], weights[k]) for k in sizes], "key string, source_size long, weight int")
    assert {r.key: pytest.approx(r.target) for r in share_out(sources).collect()} == brute.targets(sizes, weights)
    mixed = mix(docs, block_words=16)
    assert mixed.columns == docs.columns
    words = {d["doc_id"]: len(brute.WORD.findall(d["text"] or "")) for d in rows}
    totals, taken, each = {}, {}, {}
    for d in rows:
        totals[d["source"]] = totals.get(d["source"], 0) + words[d["doc_id"]]
    for r in mixed.collect():
        n = len(brute.WORD.findall(r.text))
        taken[r.source], each[r.doc_id] = taken.get(r.source, 0) + n, each.get(r.doc_id, 0) + n
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    want = brute.targets(totals, {s: i % 3 + 1 for i, s in enumerate(order)})
    assert all(abs(taken[s] - want[s]) <= 32 for s in want)
    assert all(n <= 3 * words[i] for i, n in each.items())


def test_mix_follows_its_shards_and_slots(docs):
    sized = docs.select(source_key(docs["source"]).alias("key"), count_words(F.coalesce("text", F.lit(""))).alias("size"))
    sources = share_out(measured_sources(sized))
    sizes = {r.key: r.source_size for r in sources.collect()}
    slots = sorted(tuple(r) for r in draw_slots(sources, 16, shard_slots=20).select("shard", "slot", "key", "block").collect())
    assert slots[-1][0] > 3
    want = [key for _, _, key, block in slots for _ in range(min(16, sizes[key] - 16 * block))]
    mixed = mix(docs, block_words=16, shard_slots=20).collect()
    assert [key for r in mixed for key in ["" if r.source is None else f"={r.source}"] * len(brute.WORD.findall(r.text))] == want


def test_shards_of_each_document(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(mixing, "draw_slots", partial(draw_slots, shard_slots=2))
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    got = mixed_documents(spark, str(tmp_path)).collect()
    assert all((r.shards > 0) == (r.taken > 0) for r in got)
    assert max(r.shards for r in got) > 1


def test_words_and_sources(spark):
    row = spark.createDataFrame([("a b  c\n", None)], "text string, source string")
    assert row.select(count_words(row["text"]), source_key(row["source"])).first() == (2, "")


def test_chat_layouts_and_control_strings(spark):
    """The turns are made up for the test."""
    said = r"\<|end|> <^| <|turn user|> ok"
    turns = spark.createDataFrame([(1, 1, "assistant", said), (1, 0, "user", None), (1, 2, None, ""), (2, 0, "gpt", "é")],
                                  "conv_id long, turn long, role string, text string")
    chats = format_chats(canonical_turns(turns))
    read = {r.conv_id: r for r in chats.select("conv_id", read_turns(chats["formatted"]).alias("turns"),
                                               read_loss_text(chats["formatted"], chats["loss_spans"]).alias("loss")).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", ""), ("assistant", said), ("", "")]
    assert (read[1].loss, read[2].loss) == (said, "é")
    mixed = spark.createDataFrame(
        [(1, [("user", "q"), ("assistant", "a")], None, None, None, "x"), (2, None, "do", "this", "done", "x"), (3, None, None, None, None, "x")],
        "conv_id long, messages array<struct<role: string, content: string>>, instruction string, input string, output string, other string")
    with pytest.raises(Exception, match="no known layout fits the record 3"):
        canonical_turns(mixed).collect()
    got = sorted(tuple(r) for r in canonical_turns(mixed.filter("conv_id < 3")).collect())
    assert got == [(1, 0, "user", "q"), (1, 1, "assistant", "a"), (2, 0, "user", "do\nthis"), (2, 1, "assistant", "done")]


def test_chat_layouts_with_more_or_fewer_fields(spark):
    """The turns are made up for the test."""
    rows = [(1, "do", "this", "done", "all of it", None, None, None, None), (2, "do", None, None, None, None, None, None, None),
            (3, None, None, None, None, [("user", "q", 1)], "q", None, None), (4, None, None, None, "x", None, "p", None, "r"),
            (5, None, None, None, None, None, "p", "c", None), (6, None, None, None, None, None, "p", None, None)]
    records = spark.createDataFrame(rows, """conv_id long, instruction string, input string, output string, text string,
        messages array<struct<role: string, content: string, id: int>>, prompt string, completion string, response string""")
    said = {}
    for r in sorted(canonical_turns(records).collect()):
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    pair = lambda q, a: [("user", q), ("assistant", a)]
    assert said == {1: pair("do\nthis", "done"), 2: pair("do", ""), 3: [("user", "q")], 4: pair("p", "r"), 5: pair("p", "c"), 6: pair("p", "")}


def test_rows_of_one_turn_mix_with_other_layouts(spark):
    """The turns are made up for the test."""
    rows = [(1, 5, "human", "q", None), (1, None, None, None, None), (1, 6, None, "a", None), (2, None, None, None, [("user", "hi")])]
    records = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, messages array<struct<role: string, content: string>>")
    got = {tuple(r) for r in canonical_turns(records).collect()}
    assert got == {(1, 5, "user", "q"), (1, None, "", ""), (1, 6, "", "a"), (2, 0, "user", "hi")}


def test_empty_tables(spark, empty):
    path = fresh_path(spark, "tokens")
    write_tokens(empty, path, os.path.join(FOLDER, TOKENIZER))
    for result in (read_tokens(spark, path), encode_pieces(empty, PIECES), keep_identified(empty), scan_secrets(empty), mix(empty)):
        assert result.count() == 0
