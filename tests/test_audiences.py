"""Tests for holdout sampling and dormant account erasure."""

from __future__ import annotations

from collections import Counter

from screentally.plans.cohort.holdout import (
    run_campaign_holdout_audience,
    assign_experiment_arms,
)
from screentally.plans.identity.erasure import run_dormant_account_erasure
from tests.rows import DAY, movie_order, vip_order, member
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    write_source_tables,
)

AUDIENCE_SQL = """
    SELECT *, count(*) OVER (PARTITION BY active_days, subscriber) AS stratum_size
    FROM (
        SELECT account AS open_id, count(DISTINCT dt) AS active_days, account IN (
            SELECT upper(qq_openid) FROM vip_orders
            WHERE dt = '2020-01-08' AND price > 0 AND qq_openid <> ''
        ) AS subscriber
        FROM (SELECT dt, upper(third_open_id) AS account FROM device_accounts)
        WHERE dt BETWEEN '2019-12-12' AND '2020-01-08' AND account <> '' AND account NOT IN (
            SELECT upper(open_id) FROM cohort_days WHERE dt <= '2020-01-08' AND open_id <> '')
        GROUP BY account)"""


def test_holds_out_ten_percent_per_stratum_and_persists_seed(spark, sources, workspace):
    audience_df = run_campaign_holdout_audience(
        spark, sources["sample"], seed=7, workspace=workspace
    )
    assert_matches_sql(audience_df.drop("arm"), sources["sample"], AUDIENCE_SQL)
    rows = spark.table(workspace.table("campaign_audience")).collect()
    holdout_counts = Counter(row[1:3] for row in rows if row.arm == "holdout")
    assert all(
        holdout_counts[row[1:3]] == (row.stratum_size + 5) // 10 and row.seed == 7
        for row in rows
    )


def test_holdout_is_deterministic_per_seed_and_uniform_across_ids(spark):
    accounts = [(f"{n:04}", 1, False) for n in range(4005)]

    def get_holdout_ids(rows: list[tuple], seed: int) -> set[int]:
        stratum_df = create_df(
            spark, "open_id string, active_days bigint, subscriber boolean", rows
        )
        holdout_df = assign_experiment_arms(stratum_df, 0.1, seed).where(
            "arm = 'holdout'"
        )
        return {int(row.open_id) for row in holdout_df.collect()}

    holdout_ids = get_holdout_ids(accounts, 1)
    assert len(holdout_ids) == 401 and holdout_ids == get_holdout_ids(accounts[::-1], 1)
    assert 15 < len(holdout_ids & get_holdout_ids(accounts, 2)) < 70
    assert all(
        65 < count < 135
        for count in Counter(n * 4 // 4005 for n in holdout_ids).values()
    )


def test_erasure_nulls_all_dormant_id_variants_and_preserves_other_values(
    spark, workspace, tmp_path
):
    def make_tables(
        dormant_id: str | None, id_variant: str | None
    ) -> dict[str, list[tuple]]:
        old_day = "2019-01-01"
        members = [
            member(old_day, open_id)
            for open_id in (dormant_id, "back", " ", None, "WALLET")
        ]
        return {
            "cohort_days": members * 2,
            "device_accounts": [(DAY, "TV", " BACK")],
            "movie_orders": [movie_order(id_variant, None)],
            "vip_orders": [
                vip_order("Back", old_day, "V1", wx_openid="wallet"),
                vip_order("", "null", "V2", wx_openid=id_variant),
            ],
        }

    source = write_source_tables(tmp_path, make_tables("GONE", " go ne"))
    run_dormant_account_erasure(spark, source, workspace=workspace)
    for name, rows in make_tables(None, None).items():
        assert_rows(spark.table(workspace.table(f"erased_{name}")), rows)
