"""Tests for the uplift study, using synthetic accounts with a known treatment effect."""

from __future__ import annotations

from itertools import count

import pytest

from screentally.models.uplift import run_cohort_payment_uplift
from tests.rows import movie_order, member, play
from tests.support import write_source_tables

BASELINE_DAY = "2019-11-10"
JOINING_DAY = "2019-12-01"
OUTCOME_DAY = "2019-12-30"


def test_matching_removes_heavy_viewer_selection_bias(spark, tmp_path):
    """Heavy viewers buy three more movies and join more often; the true uplift is one movie."""
    group_sizes = {
        (True, True): 8,
        (True, False): 2,
        (False, True): 2,
        (False, False): 8,
    }
    tables = {"plays": [], "device_accounts": [], "cohort_days": [], "movie_orders": []}
    ids = count()

    def add_orders(account: str, day: str, num_orders: int) -> None:
        for _ in range(num_orders):
            order = movie_order(account, day, dt="2020-01-12", order_id=next(ids))
            tables["movie_orders"] += [order, order]

    for (is_heavy, is_member), size in group_sizes.items():
        for _ in range(size):
            account = f"account{next(ids)}"
            tables["device_accounts"].append((BASELINE_DAY, account, account))
            tables["plays"] += [play(account, 36_000, BASELINE_DAY)] * is_heavy
            tables["cohort_days"] += [member(JOINING_DAY, account)] * is_member
            add_orders(account, OUTCOME_DAY, 3 * is_heavy + is_member)
            add_orders(account, "2019-12-31", 2 * (not is_member))
    tables["device_accounts"].append((BASELINE_DAY, None, "veteran"))
    tables["cohort_days"].append(member("2019-06-01", "veteran"))
    add_orders("veteran", OUTCOME_DAY, 20)

    rows = run_cohort_payment_uplift(
        spark, write_source_tables(tmp_path, tables)
    ).collect()
    (overall,) = [row for row in rows if row.grain == "all"]
    assert (overall.members, overall.controls, overall.matched_members) == (10, 10, 10)
    assert [row.uplift for row in rows] == pytest.approx([1, 1, 1])
    assert overall.std_error == pytest.approx(0)


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_strata_sum_to_total_and_unmatched_strata_have_null_uplift(
    spark, sources, kind
):
    rows = run_cohort_payment_uplift(spark, sources[kind]).collect()
    sizes = [
        sum(r.members + r.controls for r in rows if r.grain == g)
        for g in ("stratum", "all")
    ]
    assert sizes[0] == sizes[1]
    assert all((row.uplift is None) == (row.matched_members == 0) for row in rows)
