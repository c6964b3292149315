"""Detect anomalous deliveries, such as truncated files or amounts in cents or with extra zeros.

Each delivery is summarized by a few metrics. A metric's expected value is its rolling median over
the feed's preceding deliveries, and its spread is their median absolute deviation from their own
expected values. Medians are robust to the initial full extract and to earlier anomalies. Scores
never depend on later deliveries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.functions.conditions import all_not_null
from loanloom.operators.deliveries import DELIVERY_KEY
from loanloom.operators.joins import union_all
from loanloom.operators.latest import first_per_key
from loanloom.plans.feeds import SOURCES, Feeds, LoanSystem, Source, drawn_amount
from loanloom.plans.suites import structured_suite
from loanloom.quality.screening import summarize_deliveries

# Maximum and minimum number of preceding deliveries in the baseline.
_HISTORY_WINDOW = 28
_MIN_HISTORY = 3

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826

# Lower bound on the spread of each metric. Row counts and amounts are on a log scale, so 0.05
# corresponds to 5%.
_MIN_SPREAD = {
    "log_rows": 0.05,
    "log_amount": 0.05,
    "log_drawn": 0.05,
    "log_largest": 0.25,
    "null_rate": 0.01,
}


def compute_delivery_metrics(feeds: Feeds, source: Source) -> DataFrame:
    """Return one row per delivery with its metrics and a `passed_tests` flag."""
    mapped_cols = [
        source.mapping.renames.get(name, name) for name in source.fields.names
    ]
    mean_exprs = {"null_rate": (~all_not_null(*mapped_cols)).cast("double")}
    max_exprs = {}
    if isinstance(source, LoanSystem):
        mean_exprs.update(
            log_amount=F.log("loan_amount"), log_drawn=F.log(drawn_amount())
        )
        max_exprs.update(log_largest=F.log("loan_amount"))
    rules = structured_suite()[source.table]
    return summarize_deliveries(
        feeds.rows(source), rules, source.key, mean_exprs, max_exprs
    ).withColumns(
        {
            "feed": F.lit(source.feed),
            "passed_tests": F.col("bad_rows") + F.col("repeated_ids") == 0,
            "log_rows": F.log("row_count"),
        }
    )


def learn_delivery_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Score each delivery, and set `alert` on anomalous ones that pass all declared tests.

    `metric` is the metric with the highest robust z-score (`score`) relative to its `expected`
    value. A feed's first deliveries have too little history and get a null score.
    """
    feeds = Feeds.open(spark, data_dir)
    key_cols = ["feed", *DELIVERY_KEY]
    metrics = union_all(
        (compute_delivery_metrics(feeds, s) for s in SOURCES), pad=True
    ).unpivot(
        [*key_cols, "row_count", "passed_tests"],
        list(_MIN_SPREAD),
        "metric",
        "observed",
    )

    metric_window = Window.partitionBy("feed", "metric").orderBy(
        "ingestion_ts", "batch_date"
    )
    baseline_window = metric_window.rowsBetween(-_HISTORY_WINDOW, -1)
    has_history = F.count("observed").over(baseline_window) >= _MIN_HISTORY
    expected = F.when(has_history, F.percentile("observed", 0.5).over(baseline_window))
    deviation = F.abs(F.col("observed") - F.col("expected"))
    min_spread = F.create_map(*(F.lit(x) for pair in _MIN_SPREAD.items() for x in pair))
    spread = F.greatest(
        _MAD_TO_SIGMA * F.percentile(deviation, 0.5).over(baseline_window),
        min_spread[F.col("metric")],
    )
    scored = metrics.withColumn("expected", expected).withColumn(
        "score", deviation / spread
    )

    is_anomaly = (F.col("score") > threshold).eqNullSafe(True)
    top_metrics = first_per_key(scored, key_cols, [F.desc("score"), F.asc("metric")])
    return top_metrics.withColumns(
        {"unusual": is_anomaly, "alert": is_anomaly & F.col("passed_tests")}
    )
