"""Dashboard metrics that cannot be derived from the monthly sales view."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import month_start
from loanloom.functions.money import TOTAL, safe_divide, total_or_zero
from loanloom.functions.sketches import distinct_sketch
from loanloom.operators.subtotals import compute_subtotals
from loanloom.plans.feeds import CUSTOMERS, Feeds
from loanloom.plans.period import RUN_DATE
from loanloom.plans.sales.facts import GROUP, build_borrower_facts
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Warehouse

CUSTOMER_SKETCHES = "sales/monthly_customer_sketches"

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up loan sales by month, state, industry and product, with exact distinct counts.

    `depth` identifies the rollup level of each row.
    """
    feeds = Feeds.open(spark, data_dir)
    facts = build_borrower_facts(feeds.current_loans(), feeds.current(CUSTOMERS))
    totals = compute_subtotals(
        materialize(facts.select(*GROUP, "loan_id", "customer", "exposure")),
        GROUP,
        sums={"total_exposure": "exposure"},
        distinct={"loan_count": "loan_id", "unique_customers": "customer"},
    )
    return totals.select(
        "depth",
        *GROUP,
        "loan_count",
        F.col("total_exposure").cast(TOTAL),
        "unique_customers",
    )


def monthly_sales_trend(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return monthly originations per source system, with year-to-date totals and growth rates.

    Growth is measured against exactly one and twelve calendar months earlier, and is null if that
    month has no positive exposure.
    """
    monthly_totals = (
        Feeds.open(spark, data_dir)
        .current_loans()
        .where(F.col("origination_date") <= run_date)
        .groupBy(
            "source_system", month_start("origination_date").alias("origination_month")
        )
        .agg(
            F.count("*").alias("loans"), total_or_zero("loan_amount").alias("exposure")
        )
    )
    year = F.year("origination_month")
    month_window = Window.partitionBy("source_system").orderBy(
        12 * year + F.month("origination_month")
    )
    ytd_window = Window.partitionBy("source_system", year).orderBy("origination_month")

    def growth_rate(lag_months: int) -> Column:
        prior_exposure = F.max("exposure").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.when(
            prior_exposure > 0, safe_divide(F.col("exposure"), prior_exposure) - 1
        )

    return monthly_totals.withColumns(
        {
            "ytd_exposure": F.sum("exposure").over(ytd_window).cast(TOTAL),
            "mom_growth": growth_rate(1),
            "yoy_growth": growth_rate(12),
        }
    )


def approx_exposure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 loan amounts per source system and origination year."""
    quantiles = F.percentile_approx(
        "loan_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        Feeds.open(spark, data_dir)
        .current_loans()
        .where(F.col("loan_amount").isNotNull())
        .groupBy("source_system", F.year("origination_date").alias("origination_year"))
        .agg(
            F.count("*").alias("loans"),
            F.min("loan_amount").alias("min_amount"),
            F.max("loan_amount").alias("max_amount"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up loan counts and customer HLL sketches by month, quarter, year and overall."""
    measures = [
        F.coalesce(F.sum("loans"), F.lit(0)).alias("loans"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    ]
    periods = (
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("month", grain).alias("period_start")
        )
        for grain in ("month", "quarter", "year")
    )
    by_period = sketches.select("*", F.inline(F.array(*periods))).groupBy(
        "grain", "period_start"
    )
    grand_total = sketches.agg(F.lit("all").alias("grain"), *measures)
    return by_period.agg(*measures).unionByName(grand_total, allowMissingColumns=True)


def approx_unique_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store one HLL sketch per month and use them to estimate distinct borrowers per period."""
    table = Warehouse(spark, warehouse_dir).table(CUSTOMER_SKETCHES)
    table.replace(
        Feeds.open(spark, data_dir)
        .current_loans()
        .where(F.col("origination_date").isNotNull())
        .groupBy(month_start("origination_date").alias("month"))
        .agg(
            F.count("*").alias("loans"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )
    return roll_up_sketches(table.read())
