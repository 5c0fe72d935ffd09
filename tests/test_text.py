"""Text semantics against plain Python versions of the same rules."""

import os
import unicodedata

import pyarrow.parquet as pq
import pytest
import regex

from relspark.functions.columns import SPECIAL_FEATURES
from relspark.plans import adhoc, views

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def table(folder, name):
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet")).to_pylist()


def base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def strip_accents(s):
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) not in ("Mn", "Me"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyword_search(spark, folder):
    terms = ["dragon", "cafe", "Café", "épique"]
    wanted = {strip_accents(t.lower()) for t in terms}
    want = []
    for f in table(folder, "film"):
        toks = set()
        for text in (f["title"], f["description"]):
            if text:
                toks |= {strip_accents(t.lower()) for t in regex.findall(r"[\p{L}\p{N}]+", text)}
        n = len(toks & wanted)
        if n:
            want.append((f["film_id"], f["title"], n))
    got = [tuple(r) for r in adhoc.keyword_search(spark, base(folder), terms).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_special_features(spark, folder):
    want = []
    for f in table(folder, "film"):
        sf = f["special_features"]
        if sf is None:
            want.append((f["film_id"], None, None))
            continue
        pieces = [p.strip() for p in sf.split(",")]
        low = {p.lower() for p in pieces}
        feats = [m for m in SPECIAL_FEATURES if m.lower() in low]
        unknown = []
        for p in pieces:
            if p and p.lower() not in {m.lower() for m in SPECIAL_FEATURES} and p not in unknown:
                unknown.append(p)
        want.append((f["film_id"], feats, unknown))
    got = [(r[0], r[1], r[2]) for r in adhoc.normalize_special_features(spark, base(folder)).collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])


def test_sentence_case_names(spark):
    from relspark.functions.columns import sentence_case
    # Names made up for the test.
    df = spark.createDataFrame([("ANNA LISE",), ("O'REILLY",), ("ÉLODIE",), (" MÜLLER",), ("",), (None,)], "n string")
    got = [r[0] for r in df.select(sentence_case("n")).collect()]
    assert got == ["Anna lise", "O'reilly", "Élodie", " müller", "", None]


@pytest.mark.parametrize("folder", FOLDERS)
def test_nicer_film_list_matches_film_list_except_names(spark, folder):
    plain = {(r.FID, r.category): r for r in views.film_list(spark, base(folder)).collect()}
    nicer = {(r.FID, r.category): r for r in views.nicer_but_slower_film_list(spark, base(folder)).collect()}
    assert plain.keys() == nicer.keys()
    for k, r in plain.items():
        assert r[:7] == nicer[k][:7]
        assert (r.actors is None) == (nicer[k].actors is None)
        if r.actors:
            assert r.actors.lower() == nicer[k].actors.lower()


@pytest.mark.parametrize("folder", FOLDERS)
def test_actor_info(spark, folder):
    films = {f["film_id"]: f["title"] for f in table(folder, "film")}
    roles = {(r["actor_id"], r["film_id"]) for r in table(folder, "film_actor")}
    cats = {(r["film_id"], r["name"]) for r in table(folder, "film_category")}
    want = {}
    for a in table(folder, "actor"):
        per_cat = {}
        for aid, fid in roles:
            if aid != a["actor_id"] or fid not in films:
                continue
            for cfid, name in cats:
                if cfid == fid:
                    per_cat.setdefault(name, []).append(films[fid])
        if not per_cat:
            want[a["actor_id"]] = None
            continue
        entries = []
        for name in sorted(per_cat):
            titles = sorted(per_cat[name], key=lambda t: (strip_accents(t).casefold(), t))
            entries.append(f"{name}: " + ", ".join(titles))
        want[a["actor_id"]] = "; ".join(entries)
    got = {r.actor_id: r.film_info for r in views.actor_info(spark, base(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_actor_names_not_customers(spark, folder):
    def key(n):
        return tuple(None if x is None else strip_accents(x).casefold() for x in n)

    def names(rows):
        return [(r["first_name"], r["last_name"]) for r in rows
                if r["first_name"] is not None and r["last_name"] is not None
                and r["first_name"].lower().startswith("j") and r["last_name"].lower().startswith("d")]
    taken = {key(n) for n in names(table(folder, "renter"))}
    groups = {}
    for n in names(table(folder, "actor")):
        if key(n) not in taken:
            groups.setdefault(key(n), []).append(n)
    want = sorted(min(v) for v in groups.values())
    got = sorted(tuple(r) for r in adhoc.actor_names_not_customers(spark, base(folder)).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximations_within_five_percent(spark, folder):
    import duckdb
    b = base(folder)
    con = duckdb.connect()
    exact = dict(((s, m), n) for s, m, n in con.execute(f"""
        SELECT i.store_id, strftime(r.rental_date, '%Y-%m'), count(DISTINCT r.customer_id)
        FROM '{b}/rental.parquet' r JOIN '{b}/inventory.parquet' i USING (inventory_id) GROUP BY 1, 2""").fetchall())
    got = {(r[0], r[1]): r[2] for r in adhoc.approx_active_renters_by_month(spark, b).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    days = con.execute(f"""
        SELECT i.store_id, list(date_diff('microsecond', r.rental_date, r.return_date) / 86400e6)
        FROM (SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM '{b}/rental.parquet'
              WHERE return_date >= rental_date) r JOIN '{b}/inventory.parquet' i USING (inventory_id)
        GROUP BY 1""").fetchall()
    import math
    want = {}
    for store, values in days:
        values = sorted(values)

        def pct(q, values=values):
            return values[max(0, math.ceil(q * len(values)) - 1)]
        want[store] = (len(values), pct(0.5), pct(0.9))
    got = {r[0]: (r[1], r[2], r[3]) for r in adhoc.approx_rental_days_percentiles(spark, b).collect()}
    assert got.keys() == want.keys()
    for s, (n, p50, p90) in want.items():
        assert got[s][0] == n
        assert abs(got[s][1] - p50) <= 0.05 * abs(p50) and abs(got[s][2] - p90) <= 0.05 * abs(p90)
