"""Subscriber acquisition, retention, churn and lifetime value, for known payers only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    first,
    get,
    inline,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from screentally import defaults
from screentally.functions.days import (
    DayRange,
    day_literal,
    month_id,
    month_start,
    calendar_months_between,
)
from screentally.functions.numbers import MONEY, share, sum_money, sum_or_zero
from screentally.operators.cumulative import collect_distinct_dates
from screentally.operators.ranking import with_quantile_scores
from screentally.operators.spine import align_days, fill_ages
from screentally.plans.payers.lines import (
    filter_known_payers,
    load_paid_lines,
    payer_ledger,
)
from screentally.workspace import materialize


def payer_lifetime_value(lines: DataFrame, end_date: str) -> DataFrame:
    """Compute lifetime value per monthly acquisition cohort through the month of ``end_date``."""
    cohort_metrics = (
        filter_known_payers(lines)
        .groupBy("openid", month_start("pay_date").alias("month"))
        .agg(sum_money("price").alias("spend"))
        .withColumn("first", F.min("month").over(Window.partitionBy("openid")))
        .groupBy("first", calendar_months_between("month", "first").alias("month_no"))
        .agg(count("openid").alias("buyers"), sum_money("spend").alias("revenue"))
    )
    cumulative_window = Window.partitionBy("first").orderBy("month_no")
    cohort_size = first("buyers").over(cumulative_window)
    cohort_months = fill_ages(
        cohort_metrics,
        "first",
        "month_no",
        calendar_months_between(day_literal(end_date), "first"),
    )
    return cohort_months.select(
        month_id("first").alias("first_month"),
        "month_no",
        cohort_size.alias("payers"),
        zeroifnull("buyers").alias("buyers"),
        zeroifnull("revenue").cast(MONEY).alias("revenue"),
        (F.sum("revenue").over(cumulative_window).cast("double") / cohort_size).alias(
            "value_per_payer"
        ),
    )


def payer_growth_accounting(lines: DataFrame, days: DayRange) -> DataFrame:
    """Count new, retained, returned and lapsed payers in each month that overlaps ``days``."""
    month = col("month")

    def has_purchase_at(month_offset: int) -> Column:
        adjacent_month = get("months", col("position") + month_offset)
        return adjacent_month.eqNullSafe(add_months(month, month_offset))

    active_status = (
        when(col("position") == 0, "new_payers")
        .when(has_purchase_at(-1), "retained")
        .otherwise("returned")
    )
    churn_status = when(~has_purchase_at(1), "lapsed")
    transitions = array(
        struct(month.alias("dt"), active_status.alias("move")),
        struct(add_months(month, 1).alias("dt"), churn_status.alias("move")),
    )
    statuses = ("new_payers", "retained", "returned", "lapsed")
    monthly_counts = (
        collect_distinct_dates(
            filter_known_payers(lines), ["openid"], month_start("pay_date"), "months"
        )
        .select("months", posexplode("months").alias("position", "month"))
        .select(inline(transitions))
        .groupBy("dt")
        .agg(
            count_if(col("move") != "lapsed").alias("buyers"),
            *(count_if(col("move") == status).alias(status) for status in statuses),
        )
    )
    report_range = days.from_month_start()
    return (
        align_days(report_range, monthly_counts)
        .where(report_range.covers("dt") & (dayofmonth("dt") == 1))
        .select(
            month_id("dt").alias("month_id"),
            *(zeroifnull(name).alias(name) for name in ("buyers", *statuses)),
        )
    )


def repurchase_gaps(lines: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of the gap between the n-th pay date and the next.

    Gaps are whole days, so the percentiles use a histogram whose size is bounded by the date range.
    """
    purchase_no = (col("position") + 1).alias("purchase_no")
    histogram = (
        collect_distinct_dates(
            filter_known_payers(lines), ["openid"], "pay_date", "dates"
        )
        .select("dates", posexplode("dates").alias("position", "date"))
        .groupBy(purchase_no, datediff(get("dates", purchase_no), "date").alias("gap"))
        .agg(count("date").alias("payers"))
        .withColumn("repeaters", when(col("gap").isNotNull(), col("payers")))
    )
    purchase_window = Window.partitionBy("purchase_no")
    cumulative_histogram = histogram.withColumns(
        {
            "no_longer": F.sum("repeaters").over(purchase_window.orderBy("gap")),
            "all_gaps": F.sum("repeaters").over(purchase_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("no_longer") * 100 >= col("all_gaps") * percent, col("gap"))
        )

    return cumulative_histogram.groupBy("purchase_no").agg(
        F.sum("payers").alias("payers"),
        sum_or_zero("repeaters").alias("repeaters"),
        share(F.sum(col("gap") * col("payers")), F.sum("repeaters")).alias("mean_gap"),
        percentile(50).alias("median_gap"),
        percentile(90).alias("p90_gap"),
    )


def payer_value_tags(lines: DataFrame, as_of: str, num_quantiles: int = 5) -> DataFrame:
    """Assign each payer quantile scores for recency, frequency and monetary value (RFM)."""
    payers = payer_ledger(filter_known_payers(lines)).select(
        "openid",
        datediff(day_literal(as_of), "last_date").alias("idle_days"),
        "order_count",
        "amount",
    )
    rfm_metrics = {
        "recency_score": -col("idle_days"),
        "frequency_score": col("order_count"),
        "spend_score": col("amount"),
    }
    return with_quantile_scores(materialize(payers), rfm_metrics, num_quantiles)


def run_payer_lifetime_value(
    spark: SparkSession, source: str, *, snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT
) -> DataFrame:
    """Report cumulative revenue per subscriber for each monthly acquisition cohort.

    One row per ``first_month`` and month offset (``month_no``): the cohort size (``payers``), that
    month's ``buyers`` and ``revenue``, and the cumulative ``value_per_payer``.
    """
    return payer_lifetime_value(load_paid_lines(spark, source, snapshot), snapshot)


def run_payer_growth_accounting(
    spark: SparkSession,
    source: str,
    *,
    days: DayRange = defaults.SUBSCRIPTION_DAYS,
    snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT,
) -> DataFrame:
    """Break down the month-over-month change in paying subscribers.

    A month's ``buyers`` are ``new_payers``, ``retained`` from the previous month, or ``returned``
    after a gap. ``lapsed`` counts the previous month's buyers who made no purchase this month.
    """
    return payer_growth_accounting(load_paid_lines(spark, source, snapshot), days)


def run_repurchase_gaps(
    spark: SparkSession, source: str, *, snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT
) -> DataFrame:
    """Report repeat buyer counts and the time between consecutive purchases.

    One row per ``purchase_no``, counting same-day orders as one purchase: its ``payers``, the
    ``repeaters`` among them, and their mean, median and 90th-percentile days to the next purchase.
    """
    return repurchase_gaps(load_paid_lines(spark, source, snapshot))


def run_payer_value_tags(
    spark: SparkSession, source: str, *, snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT
) -> DataFrame:
    """Tag every subscriber with recency, frequency and spend scores from 1 to 5.

    One row per ``openid`` with ``idle_days``, ``order_count`` and ``amount``. Each score is the
    payer's quintile for that metric, 5 being the best.
    """
    return payer_value_tags(load_paid_lines(spark, source, snapshot), snapshot)
