"""The stored index of film terms against a plain version, and searches that read only their terms."""

import collections
import math

import pytest
import regex

from relspark.functions.columns import normalize_term
from relspark.plans.maintenance import film_text_sync_batch
from relspark.sources.tables import RentalTables
from relspark.streaming.term_index import TermIndex, film_term_index


def plain_index(films):
    """(term, film_id): (occurrences, score) of (film_id, title, description) rows."""
    found = {i: collections.Counter(normalize_term(w) for w in regex.findall(r"[\p{L}\p{N}]+", f"{title} {text or ''}")) for i, title, text in films}
    held = collections.Counter(term for terms in found.values() for term in terms)
    return {(t, i): (n, n * math.log10(len(found) / held[t]) ** 2) for i, terms in found.items() for t, n in terms.items()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base_dir(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_index_equals_a_plain_one(spark, base_dir):
    want = plain_index(tuple(r) for r in film_text_sync_batch(spark, base_dir, exact=True).collect())
    got = {(r.term, r.film_id): (r.occurrences, r.score) for r in film_term_index(spark, base_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_changes_one_by_one_and_searches(spark, sf_small, tmp_path):
    db = RentalTables(spark, sf_small)
    index = TermIndex(spark, str(tmp_path), db.film, buckets=16)
    index.apply(db.film_changes.filter("seq % 2 = 0"), 0)
    before = index.terms.record()
    few = db.film_changes.filter("seq % 2 = 1").orderBy("seq").limit(1)
    index.apply(few, 1)
    assert sum(v == 1 for v in index.terms.record().values()) < len(before)
    index.apply(db.film_changes.filter("seq % 2 = 1"), 2)
    want = plain_index(tuple(r) for r in film_text_sync_batch(spark, sf_small, exact=True).collect())
    terms = [t for t, _ in collections.Counter(t for t, _ in want).most_common(40)][10::10]
    relevance = collections.Counter()
    for (term, film), (_, score) in want.items():
        if term in terms:
            relevance[film] += score
    asked = index.search([terms[0].upper(), *terms, "no-such-word"])
    assert len(asked.inputFiles()) <= 2 * len(terms)
    got = {r.film_id: r.relevance for r in asked.collect()}
    assert got == pytest.approx(dict(relevance))
