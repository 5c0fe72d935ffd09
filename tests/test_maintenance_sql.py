"""Maintenance jobs against independently written DuckDB SQL."""

import os

import pytest

from relspark.plans import maintenance as M
from tests.conftest import assert_same_rows

CASES = [
    (M.check_unique_keys, M.CHECK_UNIQUE_KEYS_SQL),
    (M.check_foreign_keys, M.CHECK_FOREIGN_KEYS_SQL),
    (M.check_domains, M.CHECK_DOMAINS_SQL),
    (M.deactivate_idle_renters, M.DEACTIVATE_IDLE_RENTERS_SQL),
    (M.purge_returned_rentals, M.PURGE_RETURNED_RENTALS_SQL),
    (M.delete_rentals_set_null, M.DELETE_RENTALS_SET_NULL_SQL),
    (M.delete_store_copies_restrict, M.DELETE_STORE_COPIES_RESTRICT_SQL),
    (M.append_new_films, M.APPEND_NEW_FILMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, base), base, sql)
