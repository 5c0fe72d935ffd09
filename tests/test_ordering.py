"""Ordered lookups against plain Python, over generated request lists (hypothesis)."""

from hypothesis import given, settings
from hypothesis import strategies as st

IDS = list(range(1, 9))


@settings(max_examples=10, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), st.lists(st.sampled_from(
    ["Trailers", "trailers", " Commentaries", "Deleted Scenes ", "Behind the Scenes", "X", "", "bloopers"]),
    max_size=5).map(",".join)), min_size=1, max_size=6))
def test_special_features_normaliser(spark, texts):
    from relspark.functions.columns import SPECIAL_FEATURES, set_members, set_unknown
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, sf string")
    got = {r.id: (r.f, r.u) for r in df.select("id", set_members("sf").alias("f"), set_unknown("sf").alias("u")).collect()}
    for i, t in enumerate(texts):
        if t is None:
            assert got[i] == (None, None)
            continue
        pieces = [p.strip() for p in t.split(",")]
        low = {p.lower() for p in pieces}
        unknown = []
        for p in pieces:
            if p and p.lower() not in {m.lower() for m in SPECIAL_FEATURES} and p not in unknown:
                unknown.append(p)
        assert got[i] == ([m for m in SPECIAL_FEATURES if m.lower() in low], unknown)
