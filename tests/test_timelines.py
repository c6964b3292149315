"""Test that timelines produce correct daily snapshots with minimal shuffling."""

import random

import pytest
from pyspark.sql import functions as F

from loanloom.operators.timelines import (
    FOREVER,
    build_top_row_timeline,
    merge_adjacent_intervals,
)
from loanloom.quality.screening import mark_duplicates
from loanloom.sources.literal import create_local_dataframe
from tests.support import row_multiset, day, get_physical_plan


def test_top_row_timeline_uses_single_shuffle(spark):
    choice = random.Random(1).choice
    rows = [
        (choice(["a", "b", None]), choice(range(n, n + 30)), day(n // 5))
        for n in range(100)
    ] * 2
    reports_df = create_local_dataframe(spark, rows, "key string, age int, since date")
    timeline_df = build_top_row_timeline(reports_df, "key", [F.desc("age")])
    assert get_physical_plan(timeline_df).count("Exchange") == 1

    timeline_rows = timeline_df.collect()
    for as_of_date in map(day, range(21)):
        rows_to_date = sorted(
            (row for row in rows if row[2] <= as_of_date), key=lambda row: row[1]
        )
        active_rows = (
            row[:2] for row in timeline_rows if row.since <= as_of_date < row.until
        )
        assert row_multiset(active_rows) == row_multiset(
            {key: age for key, age, _ in rows_to_date}.items()
        )


def test_merges_only_adjacent_intervals_with_equal_values(spark):
    unmergeable_rows = [
        ("a", 1, day(2), day(3)),
        ("a", 2, day(1), day(2)),
        ("b", 2, day(0), day(1)),
        ("c", 1, day(5), day(6)),
        ("c", 1, day(1), day(4)),
        ("c", 1, day(1), day(4)),
    ]
    adjacent_rows = [("a", None, day(n), day(n + 1)) for n in (4, 3)]
    rows = [("a", None, day(5), FOREVER), *adjacent_rows, *unmergeable_rows]
    timeline_df = create_local_dataframe(
        spark, rows, "key string, amount int, since date, until date"
    )
    assert row_multiset(
        merge_adjacent_intervals(timeline_df.coalesce(1), ["key", "amount"])
    ) == row_multiset([("a", None, day(3), FOREVER), *unmergeable_rows])


@pytest.mark.parametrize("copies", [30, 30_000])
def test_marks_duplicates_consistently_under_key_skew(spark, copies):
    id_col = F.col("id")
    input_df = spark.range(copies + 10).withColumns(
        {
            "key": F.when(id_col < copies, 0).when(id_col < copies + 8, id_col),
            "broken_rules": F.array_compact(F.array(F.when(id_col < 2, "id:invalid"))),
        }
    )
    marked_df = mark_duplicates(
        input_df, ["key"], [id_col], lambda df: df.withColumn("seen", id_col)
    )
    assert row_multiset(
        marked_df.groupBy(F.get("broken_rules", 0)).count()
    ) == row_multiset([("id:invalid", 2), ("key:repeated", copies - 3), (None, 11)])
    assert row_multiset(
        marked_df.where("key = 0 AND size(broken_rules) = 0").select("seen")
    ) == {(2,): 1}
    assert marked_df.where("key = 0 AND seen IS NOT NULL").count() == (
        30 if copies == 30 else 1
    )
