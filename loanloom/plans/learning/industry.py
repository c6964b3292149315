"""Predict a customer's industry from its name.

The model is a decision list: each word maps to its most frequent sector, and a name is assigned
the sector of its highest-confidence word. The model is a DataFrame with one row per word, so
neither the vocabulary nor the set of sectors has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.joins import lookup
from loanloom.operators.latest import first_per_key
from loanloom.plans.feeds import CUSTOMERS, Feeds
from loanloom.plans.learning.holdout import TRAIN, split_by_id
from loanloom.sources.scratch import materialize

# Pseudocount added to each word's total frequency, so that rare words get a low confidence.
_CONFIDENCE_SMOOTHING = 4


def _words(col_name: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(col_name), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def fit_word_sectors(labelled: DataFrame) -> DataFrame:
    """Return the most frequent sector (`guess`) and its `confidence` per `word` in the names."""
    occurrences = labelled.select(F.explode(_words("name")).alias("word"), "sector")
    counts = occurrences.groupBy("word", "sector").count()
    return counts.groupBy("word").agg(
        F.max_by("sector", F.struct("count", "sector")).alias("guess"),
        (F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)).alias("confidence"),
    )


def learn_missing_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing customer industries from company names.

    Every customer gets a `predicted_sector` alongside its recorded one, so the model can be
    evaluated on the held-out `test` rows. Names with no known word fall back to the most frequent
    sector.
    """
    sector = F.col("customer_industry")
    split = F.when(sector.isNull(), "unlabelled").otherwise(split_by_id("customer_id"))
    customers = materialize(
        Feeds.open(spark, data_dir)
        .current(CUSTOMERS)
        .select(
            F.col("customer_id").alias("cust_code"),
            split.alias("split"),
            sector.alias("sector"),
            F.col("customer_name").alias("name"),
        )
    )
    training = customers.where(F.col("split") == TRAIN)
    sector_counts = training.groupBy("sector").count()
    default_sector = sector_counts.agg(
        F.max_by("sector", F.struct("count", "sector"))
    ).scalar()

    words = customers.withColumn("word", F.explode_outer(_words("name")))
    candidates = lookup(words, fit_word_sectors(training), ["word"])
    predictions = first_per_key(
        candidates, ["cust_code"], [F.desc("confidence"), F.asc("guess")]
    )
    return predictions.select(
        "cust_code",
        "split",
        "sector",
        F.coalesce("guess", default_sector).alias("predicted_sector"),
    )
