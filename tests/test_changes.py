"""Change-feed jobs against a plain Python replay of the feed, on the tables and on hand-made rows."""

import datetime as dt
import os
import tempfile
import unicodedata

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from relspark.plans import maintenance
from tests.conftest import norm


def fold(s):
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).casefold()


def replay_mirror(films, changes, exact):
    mirror = {f["film_id"]: (f["title"], f["description"]) for f in films}
    seen = set()
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        op, b, a = c["op"], c["before"], c["after"]
        if op == "insert" and a and a["film_id"] is not None:
            mirror[a["film_id"]] = (a["title"], a["description"])
        elif op == "delete" and b and b["film_id"] is not None:
            mirror.pop(b["film_id"], None)
        elif op == "update" and a and b and a["film_id"] is not None and b["film_id"] is not None:
            def differ(x, y):
                if exact:
                    return x != y
                return x is not None and y is not None and fold(x) != fold(y)
            acts = (b["film_id"] != a["film_id"] or differ(b["title"], a["title"])
                    or differ(b["description"], a["description"]))
            if acts and b["film_id"] in mirror:
                del mirror[b["film_id"]]
                mirror[a["film_id"]] = (a["title"], a["description"])
    return sorted((k, *v) for k, v in mirror.items())


def replay_remap(films, changes):
    live = {f["film_id"]: f["film_id"] for f in films}
    hops = {f["film_id"]: 0 for f in films}
    seen = set()
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        op, b, a = c["op"], c["before"], c["after"]
        if op == "update" and a and b and a["film_id"] is not None and b["film_id"] is not None:
            if b["film_id"] != a["film_id"] and b["film_id"] in live:
                origin = live.pop(b["film_id"])
                live[a["film_id"]] = origin
                if origin is not None:
                    hops[origin] += 1
        elif op == "delete" and b and b["film_id"] is not None:
            live.pop(b["film_id"], None)
        elif op == "insert" and a and a["film_id"] is not None and a["film_id"] not in live:
            live[a["film_id"]] = None
    where = {origin: fid for fid, origin in live.items() if origin is not None}
    return sorted((f, where.get(f), hops[f]) for f in hops)


def load(base):
    films = pq.read_table(os.path.join(base, "film.parquet")).to_pylist()
    changes = pq.read_table(os.path.join(base, "film_changes.parquet")).to_pylist()
    return films, changes


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("exact", [False, True])
def test_mirror_matches_replay(spark, folder, exact):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    films, changes = load(base)
    got = sorted(tuple(norm(v) for v in r) for r in maintenance.film_text_sync_batch(spark, base, exact).collect())
    assert got == replay_mirror(films, changes, exact)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_remap_matches_replay(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    films, changes = load(base)
    got = sorted(tuple(r) for r in maintenance.film_id_remap(spark, base).collect())
    assert got == replay_remap(films, changes)


FILM_TEXT = pa.struct([("film_id", pa.int64()), ("title", pa.string()), ("description", pa.string())])


def write_feed(folder, films, changes):
    """Write a tiny film table and change feed (made up for the test) in the tables' layout."""
    ts = dt.datetime(2025, 1, 1)
    film_rows = [dict(film_id=f, title=t, description=d, release_year=None, language_id=1,
                      original_language_id=None, rental_duration=3, rental_rate=None, length=None,
                      replacement_cost=None, rating="G", special_features=None, last_update=ts)
                 for f, t, d in films]
    schema = pa.schema([("film_id", pa.int64()), ("title", pa.string()), ("description", pa.string()),
                        ("release_year", pa.int32()), ("language_id", pa.int64()),
                        ("original_language_id", pa.int64()), ("rental_duration", pa.int32()),
                        ("rental_rate", pa.decimal128(4, 2)), ("length", pa.int32()),
                        ("replacement_cost", pa.decimal128(5, 2)), ("rating", pa.string()),
                        ("special_features", pa.string()), ("last_update", pa.timestamp("us"))])
    pq.write_table(pa.Table.from_pylist(film_rows, schema), os.path.join(folder, "film.parquet"))
    cschema = pa.schema([("seq", pa.int64()), ("op", pa.string()), ("before", FILM_TEXT), ("after", FILM_TEXT),
                         ("changed_at", pa.timestamp("us"))])
    rows = [dict(seq=s, op=op, before=b, after=a, changed_at=ts) for s, op, b, a in changes]
    pq.write_table(pa.Table.from_pylist(rows, cschema), os.path.join(folder, "film_changes.parquet"))


def ft(i, t, d=None):
    return {"film_id": i, "title": t, "description": d}


def test_hand_made_feed(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    films = [(1, "ALPHA", "a"), (2, "BETA", None), (3, "GAMMA", "g")]
    changes = [
        (5, "update", ft(1, "ALPHA", "a"), ft(10, "ALPHA", "a")),        # move 1 -> 10
        (7, "update", ft(10, "ALPHA", "a"), ft(11, "ALPHA", "a2")),      # then 10 -> 11
        (6, "update", ft(1, "ALPHA", "a"), ft(12, "ALPHA", "a")),        # stale: 1 already moved
        (8, "update", ft(2, "BETA", None), ft(2, "BETA", "now set")),    # from NULL: missed unless exact
        (9, "update", ft(3, "GAMMA", "g"), ft(3, "Gamma", "g")),         # case only: missed unless exact
        (11, "INSERT", None, ft(40, "LOST", None)),                      # bad op: set aside
        (12, "update", ft(40, "LOST", None), ft(41, "LOST", None)),      # acts on an absent row: nothing
        (13, "insert", None, ft(50, "NEW", "n")),
        (13, "insert", None, ft(50, "NEW", "n")),                        # repeated seq
        (14, "delete", ft(3, "GAMMA", "g"), None),
        (15, "delete", ft(3, "GAMMA", "g"), None),                       # second delete: nothing
    ]
    write_feed(folder, films, changes)
    loose = sorted(tuple(r) for r in maintenance.film_text_sync_batch(spark, folder, exact=False).collect())
    assert loose == [(2, "BETA", None), (11, "ALPHA", "a2"), (50, "NEW", "n")]
    strict = sorted(tuple(r) for r in maintenance.film_text_sync_batch(spark, folder, exact=True).collect())
    assert strict == [(2, "BETA", "now set"), (11, "ALPHA", "a2"), (50, "NEW", "n")]
    remap = sorted(tuple(r) for r in maintenance.film_id_remap(spark, folder).collect())
    assert remap == [(1, 11, 2), (2, 2, 0), (3, None, 0)]




def _feed_strategy():
    """Random feeds within the tables' promises: moves and inserts target ids never used before."""
    from hypothesis import strategies as st
    text = st.sampled_from(["A", "a", "B", None])
    step = st.tuples(st.sampled_from(["insert", "update", "move", "delete", "INSERT", None]),
                     st.integers(min_value=1, max_value=8), text, text, st.booleans())
    return st.lists(step, min_size=1, max_size=12)


def build_feed(steps):
    fresh, rows = 20, []
    for op, at, title, desc, with_before in steps:
        if op in ("insert", "INSERT"):
            rows.append((op, None, ft(fresh, title, desc)))
            fresh += 1
        elif op == "move":
            rows.append(("update", ft(at, "A", "a"), ft(fresh, title, desc)))
            fresh += 1
        elif op == "update":
            rows.append(("update", ft(at, "A", "a"), ft(at, title, desc)))
        elif op == "delete":
            rows.append(("delete", ft(at, "A", "a") if with_before else None, None))
        else:
            rows.append((None, ft(at, title, desc), None))
    return rows


def test_random_feeds_match_replay(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=8, deadline=None)
    @given(steps=_feed_strategy(), order=st.randoms(use_true_random=False))
    def check(steps, order):
        changes = [(i + 1, op, b, a) for i, (op, b, a) in enumerate(build_feed(steps))]
        changes += [changes[0]]                      # a repeated seq
        order.shuffle(changes)                        # arrival order differs from seq order
        folder = tempfile.mkdtemp(prefix="feed-")
        films = [(1, "A", "a"), (2, "B", None), (3, "a", "A")]
        write_feed(folder, films, changes)
        film_rows = [{"film_id": f, "title": t, "description": d} for f, t, d in films]
        change_rows = [{"seq": s, "op": op, "before": b, "after": a} for s, op, b, a in changes]
        for exact in (False, True):
            got = sorted(tuple(r) for r in maintenance.film_text_sync_batch(spark, folder, exact).collect())
            assert got == replay_mirror(film_rows, change_rows, exact)
        got = sorted(tuple(r) for r in maintenance.film_id_remap(spark, folder).collect())
        assert got == replay_remap(film_rows, change_rows)
    check()


def replay_versions(films, changes):
    """Every stretch of changes during which an id had the same texts, by replaying ever longer feeds."""
    texts = lambda upto: {f: (t, d) for f, t, d in replay_mirror(films, [c for c in changes if c["seq"] <= upto], True)}
    open_since, now, done = {f: None for f in texts(-1)}, texts(-1), []
    for seq in sorted({c["seq"] for c in changes}):
        new = texts(seq)
        for film in now.keys() | new.keys():
            if now.get(film) != new.get(film):
                if film in now:
                    done.append((film, open_since[film], *now[film], seq))
                open_since[film] = seq
        now = new
    return done + [(f, open_since[f], *t, None) for f, t in now.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_has_every_version(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    films, changes = load(base)[:2]
    when = {c["seq"]: c["changed_at"] for c in changes}
    found = maintenance.film_text_history(spark, base).collect()
    assert sorted(((r.film_id, r.from_seq, r.title, r.description, r.to_seq) for r in found), key=str) == \
        sorted(replay_versions(films, changes), key=str)
    assert all(r.valid_from == when.get(r.from_seq) and r.valid_to == when.get(r.to_seq) for r in found)
