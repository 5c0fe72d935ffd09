from pyspark.sql import functions as F

from relspark.llm import substring_dedup
from relspark.llm.components import connected_components
from relspark.llm.exact_dedup import drop_copies, group_copies
from relspark.llm.hamming import bit_order, links_within, signed
from relspark.llm.near_dedup import covering_masks, drop_near_copies, near_groups
from relspark.llm.simhash import block_masks, simhash
from relspark.llm.substring_dedup import cut_repeats
from tests.llm import brute


def test_equal_texts_are_grouped(docs, rows):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in group_copies(docs).collect()}
    assert got == brute.copies(rows)


def test_one_of_each_group_stays_even_of_repeated_rows(docs, rows):
    kept = drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, c in brute.copies(rows).items() if c[2])


def test_near_copies_are_linked(docs, rows):
    prints = {d["doc_id"]: brute.shingle_print(d["text"] or "") for d in rows}
    want = brute.near_components(prints)
    got = near_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (signed(p), want[i]) for i, p in prints.items()}
    assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == sorted(set(want.values()))


def test_stages_keep_odd_columns_and_drop_copies_without_an_id(spark):
    """Columns named like those that the stages add, a struct that holds a map, and groups whose documents have no id."""
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(None, text), (None, text + " "), (None, text), (5, "other words here"), (None, "Other words here"), (7, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"_row_hash": F.lit(1), "_nth": F.lit("n"), "s": F.struct(F.create_map(F.lit(1), F.lit(2)).alias("m"))})
    for stage, left in ((drop_copies, [(None, text + " "), (None, "Other words here"), (5, "other words here"), (7, "a b c d")]),
                        (drop_near_copies, [(None, None), (5, "other words here"), (7, "a b c d")])):
        kept = stage(docs)
        assert kept.columns == docs.columns
        got = sorted(((r.doc_id, r.text if r.doc_id or stage is drop_copies else None) for r in kept.collect()), key=str)
        assert got == sorted(left, key=str)


def test_links_are_whole_when_buckets_are_dealt_out_again(spark):
    """Buckets of at most 32 fingerprints force several levels of masks."""
    prints = {i: (i * 7 ^ i << 40) & 0xFFF00000000FF for i in range(150)}
    df = spark.createDataFrame([(signed(p),) for p in prints.values()], "fingerprint long")
    want = brute.near_components({p: p for p in prints.values()})
    for masks in (covering_masks, block_masks):
        got = {r.node: r.component for r in connected_components(links_within(df, 3, masks, bucket=32)).collect()}
        groups = lambda of: {frozenset(x for x in of if of[x] == c) for c in of.values()}
        assert groups(got) == {g for g in groups(want) if len(g) > 1}


def test_masks_hide_every_choice_of_bits():
    for masks in (covering_masks, block_masks):
        family = masks(bit_order(1), 3)
        assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in family) for a in range(64) for b in range(a) for c in range(0, b, 5))


def test_a_long_chain_is_one_component(spark):
    links = spark.range(100).select((F.col("id") * 3).alias("a"), (F.col("id") * 3 + 3).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_repeated_passages_are_cut(docs, rows):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, brute.sha(bytes(r.kept))) for r in cut_repeats(docs).collect()}
    assert got == brute.without_repeats(rows)


def test_repeats_are_found_across_many_groups_of_uneven_ids(docs, rows, monkeypatch):
    """Ids far apart, in more groups than ranges; documents without an id repeat the others but not each other."""
    monkeypatch.setattr(substring_dedup, "GROUP_BLOCKS", 5)
    monkeypatch.setattr(substring_dedup, "MOST_RANGES", 4)
    digests = lambda df: sorted((r.doc_id is None, r.doc_id or 0, r.n_removed, brute.sha(bytes(r.kept))) for r in df.collect())
    want = brute.without_repeats(rows)
    spread = docs.withColumn("doc_id", F.pow(F.col("doc_id"), F.lit(8)).cast("long"))
    assert digests(cut_repeats(spread)) == sorted((False, i ** 8, want[i][1], want[i][3]) for i in want)
    half = len(rows) // 2
    alone = {i: brute.without_repeats([*rows[:half], rows[i]])[i] for i in range(half, len(rows))}
    nameless = docs.withColumn("doc_id", F.when(F.col("doc_id") < half, F.col("doc_id")))
    assert digests(cut_repeats(nameless)) == sorted(
        [(False, i, want[i][1], want[i][3]) for i in range(half)] + [(True, 0, x[1], x[3]) for x in alone.values()])


def test_groups_are_bounded_by_their_text(spark, monkeypatch):
    """Long texts among very many short ones, with ids close together."""
    monkeypatch.setattr(substring_dedup, "GROUP_BLOCKS", 50)
    size = F.when(F.col("id").between(400, 440), 40_000).when(F.col("id") != 7, 20)
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), size.cast("int")).alias("text"))
    part, groups = substring_dedup.group_by_id(docs, "doc_id", "text")
    held = docs.groupBy(part.alias("part")).agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("docs")).collect()
    assert len(held) == groups == -(-(2000 + 41 * 9) // 50)
    assert max(r.bytes for r in held) <= 1.2 * 50 * substring_dedup.BLOCK_BYTES + 40_000 and max(r.docs for r in held) <= 60


def test_empty_tables(empty):
    for result in (group_copies(empty), drop_copies(empty), near_groups(empty), drop_near_copies(empty), cut_repeats(empty)):
        assert result.count() == 0


def test_a_changed_word_moves_few_bits(rows):
    text = next(d["text"] for d in rows if len((d["text"] or "").split()) > 150)
    other = " ".join(["new", *text.split()[1:]])
    assert (simhash(text) ^ simhash(other)).bit_count() < 12 < (simhash(text) ^ simhash("some quite different text")).bit_count()
