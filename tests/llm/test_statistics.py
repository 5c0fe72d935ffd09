"""Clustering, quality rules and the divergence of sources against plain versions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from relspark.llm.centroids import WALSH, cluster_vectors, nearest
from relspark.llm.divergence import audit_sources
from relspark.llm.perfect_hash import PerfectHash
from relspark.llm.quality import RULES, counts, estimate, judge_quality
from tests.llm import brute


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors with repeats, ties, and rows that can't be clustered."""
    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [rng.gauss(x, 0.3) for x in centres[i % 5]]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(100)] + [(400 + i, [0.0] * 64) for i in range(20)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [math.nan] + [1.0] * 63, [1.0] * 63 + [-math.inf]]
    return rows + [(500 + i, v) for i, v in enumerate(odd)]


def found(df):
    return {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in df.collect()}


def test_clusters_equal_a_full_search(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumns({"cluster": F.lit("x"), "packed": F.lit(1)})
    assert found(cluster_vectors(df.repartition(7))) == brute.clusters(vectors)


def test_few_or_no_vectors(spark, vectors):
    schema = "vec_id long, embedding array<double>"
    assert found(cluster_vectors(spark.createDataFrame(vectors[:3], schema))) == brute.clusters(vectors[:3])
    assert cluster_vectors(spark.createDataFrame(vectors[-3:], schema)).isEmpty()
    with pytest.raises(Exception, match="can't be clustered exactly"):
        cluster_vectors(spark.createDataFrame([(1, [1e300] * 64)], schema))


def test_search_keeps_ties_and_large_values():
    rng = np.random.default_rng(3)
    vectors, centroids = (rng.choice([-(1 << 24), -1, 0, 1, 1 << 24], (n, 64)) for n in (50, 6))
    centroids = np.concatenate([centroids, centroids[:3], vectors[:2]])
    whole = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    cluster, distance = nearest((vectors @ WALSH.T).astype(np.int64), (centroids @ WALSH.T).astype(np.int64))
    assert (cluster == whole.argmin(axis=1)).all() and (distance == whole.min(axis=1)).all()


def test_counts_of_whole_texts(rows):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "b ", "c ", " ", "\n", "#", "é ", "\x85", "\x1c"]) for _ in range(rng.randrange(80))) for _ in range(400)]
    for text in [d["text"] or "" for d in rows] + texts:
        assert counts(text)[:5] == brute.quality_counts(text)


def test_rules_are_judged_by_how_they_agree():
    """Made-up votes: rules that are right in 60 to 95% of all cases tell good from bad better than most votes do."""
    rng = np.random.default_rng(1)
    good = rng.random(20_000) < 0.7
    right = np.array([0.95, 0.9, 0.6, 0.6, 0.6, 0.6, 0.6])
    votes = np.where(rng.random((len(good), 7)) < right, 1, -1) * np.where(good, 1, -1)[:, None]
    votes[rng.random(votes.shape) < 0.2] = 0
    share, rates = estimate(votes, np.ones(len(good)))
    assert abs(share - 0.7) < 0.03
    assert np.abs(rates - [right, 1 - right]).max() < 0.05


def test_quality_of_labelled_documents(spark, sf_mid):
    """The rules never see the labels, but agree with them."""
    docs, labels = (spark.read.parquet(f"{sf_mid}/{name}.parquet") for name in ("documents", "labels"))
    both = judge_quality(docs).join(labels.withColumnRenamed("quality", "label"), "doc_id").filter("n_words >= 10")
    pairs = [(r.kept, r.label == 1) for r in both.collect()]
    assert sum(a == b for a, b in pairs) / len(pairs) > 0.97


def test_quality_of_awkward_rows(docs, rows, empty):
    judged = judge_quality(docs.union(docs)).collect()
    assert sorted(r.doc_id for r in judged) == sorted(2 * [d["doc_id"] for d in rows])
    blank = {d["doc_id"] for d in rows if not (d["text"] or "").strip()}
    assert all(r.base_failed and not r.kept and not any(r[x] for x in RULES) for r in judged if r.doc_id in blank)
    assert judge_quality(empty).isEmpty()


def test_perfect_hash_numbers_its_keys_only():
    keys = [str(i).encode() for i in range(5000)]
    known = PerfectHash.of(keys)
    assert sorted(known.find(keys)) == list(range(5000))
    assert set(known.find([f"x{i}".encode() for i in range(5000)])) == {-1}
    assert len(PerfectHash.of([]).find([b"a"])) == 1


@pytest.mark.parametrize("settings", [{}, {"shard_terms": 20, "bundle_bytes": 2000, "sources": 1}])
def test_divergence_of_sources(docs, rows, settings):
    got = {tuple(r) for r in audit_sources(docs, least_documents=8, top=10, **settings).collect()}
    assert got == brute.divergence(rows, 8, 10)


def test_divergence_without_frequent_terms(docs, rows, empty):
    assert {tuple(r) for r in audit_sources(docs, least_documents=1000).collect()} == brute.divergence(rows, 1000)
    assert audit_sources(empty).isEmpty()
