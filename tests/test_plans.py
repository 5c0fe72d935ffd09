"""Plan shape: every job stays on the JVM, with no cartesian product and no Python in the hot path."""

import contextlib
import io
import os

import pytest

from relspark.plans import adhoc, insights, payments, routines, views

JOBS = [
    views.customer_list, views.staff_list, views.film_list, views.nicer_but_slower_film_list,
    views.sales_by_store, views.sales_by_film_category, views.actor_info,
    payments.payments_by_year, payments.monthly_payment_share, payments.payment_stats_by_customer,
    payments.recent_totals_above, payments.store_monthly_revenue,
    routines.rewards_report, routines.monthly_rewardees, routines.customer_balance, routines.film_in_stock,
    routines.film_not_in_stock, routines.inventory_in_stock, routines.inventory_held_by_customer,
    routines.overdue_rentals, routines.film_availability_by_store,
    adhoc.actor_names_not_customers, adhoc.other_staff_ids, adhoc.name_if_member, adhoc.renters_by_id_list,
    adhoc.renters_by_value_list, adhoc.renters_lookup_with_repeats, adhoc.films_by_rating_order,
    adhoc.normalize_special_features, adhoc.actor_levels, adhoc.customers_above_cohort_max,
    adhoc.customers_with_n_rentals, adhoc.film_copies_in_range, adhoc.films_sharing_rating,
    adhoc.keyword_search, adhoc.approx_active_renters_by_month, adhoc.approx_rental_days_percentiles,
    insights.top_films_by_store, insights.late_returns_by_category, insights.customer_retention_by_cohort,
    insights.store_rental_utilisation, insights.overlapping_rentals, payments.unusual_payments, payments.sales_cube,
]

# The band join is a range join by definition: its nested loop meets a broadcast band table.
NESTED_LOOP_ALLOWED = {"actor_levels"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, job):
    text = plan_text(job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    assert "CartesianProduct" not in text
    assert "EvalPython" not in text and "PythonUDF" not in text
    if job.__name__ not in NESTED_LOOP_ALLOWED:
        assert "NestedLoopJoin" not in text
    else:
        assert "BroadcastNestedLoopJoin" in text


def test_filters_reach_the_scan(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    text = plan_text(adhoc.film_copies_in_range(spark, base))
    assert "PushedFilters: [IsNotNull(film_id), GreaterThanOrEqual(film_id,13), LessThanOrEqual(film_id,15)]" in text
    text = plan_text(adhoc.renters_by_id_list(spark, base))
    assert "In(customer_id, [1,2,3])" in text
    text = plan_text(payments.recent_totals_above(spark, base))
    assert "GreaterThan(payment_date," in text
