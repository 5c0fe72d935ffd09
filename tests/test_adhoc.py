"""Ad hoc queries and routines against independently written DuckDB SQL."""

import os

import pytest

from relspark.plans import adhoc, routines
from tests.conftest import assert_same_rows

CASES = [
    (adhoc.other_staff_ids, adhoc.OTHER_STAFF_IDS_SQL),
    (adhoc.name_if_member, adhoc.NAME_IF_MEMBER_SQL),
    (adhoc.renters_by_id_list, adhoc.RENTERS_BY_ID_LIST_SQL),
    (adhoc.renters_by_value_list, adhoc.RENTERS_BY_VALUE_LIST_SQL),
    (adhoc.renters_lookup_with_repeats, adhoc.RENTERS_LOOKUP_WITH_REPEATS_SQL),
    (adhoc.films_by_rating_order, adhoc.FILMS_BY_RATING_ORDER_SQL),
    (adhoc.actor_levels, adhoc.ACTOR_LEVELS_SQL),
    (adhoc.customers_above_cohort_max, adhoc.CUSTOMERS_ABOVE_COHORT_MAX_SQL),
    (adhoc.customers_with_n_rentals, adhoc.CUSTOMERS_WITH_N_RENTALS_SQL),
    (adhoc.film_copies_in_range, adhoc.FILM_COPIES_IN_RANGE_SQL),
    (adhoc.films_in_category, adhoc.FILMS_IN_CATEGORY_SQL),
    (adhoc.films_sharing_rating, adhoc.FILMS_SHARING_RATING_SQL),
    (routines.rewards_report, routines.REWARDS_REPORT_SQL),
    (routines.monthly_rewardees, routines.MONTHLY_REWARDEES_SQL),
    (routines.customer_balance, routines.CUSTOMER_BALANCE_SQL),
    (routines.film_in_stock, routines.FILM_IN_STOCK_SQL),
    (routines.film_not_in_stock, routines.FILM_NOT_IN_STOCK_SQL),
    (routines.inventory_in_stock, routines.INVENTORY_IN_STOCK_SQL),
    (routines.overdue_rentals, routines.OVERDUE_RENTALS_SQL),
    (routines.film_availability_by_store, routines.FILM_AVAILABILITY_BY_STORE_SQL),
    (routines.run_query, routines.RUN_QUERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, base), base, sql)
