"""Check the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loanloom.operators import components
from loanloom.operators.components import with_component
from loanloom.operators.history import (
    InconsistentHistory,
    find_inconsistent_versions,
    require_consistent_history,
)
from loanloom.operators.joins import semi_join, anti_join
from loanloom.operators.near_duplicates import build_one_edit_edges
from loanloom.operators.sequences import with_running_totals_and_lags
from loanloom.plain_sql import with_shared_ctes
from loanloom.plans.curated.mastering import master_duplicate_customers
from loanloom.sources.literal import create_local_dataframe
from tests.support import row_multiset, day, run_sql


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def within_one_edit(a: str, b: str) -> bool:
    prefix_len = sum(
        1 for _ in itertools.takewhile(lambda pair: pair[0] == pair[1], zip(a, b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def test_join_keys_of_different_types_match_by_value(spark):
    long_df = spark.range(60)
    int_df = spark.range(50).select(F.col("id").cast("int"))
    assert row_multiset(semi_join(long_df, int_df, ["id"])) == row_multiset(
        spark.range(50)
    )
    assert row_multiset(anti_join(long_df, int_df, ["id"])) == row_multiset(
        spark.range(50, 60)
    )


@pytest.mark.parametrize("tasks", [8, 500])
def test_running_totals_and_lags_on_skewed_keys_match_sequential_scan(
    spark, configure, tasks
):
    configure({"spark.sql.shuffle.partitions": tasks})
    rng = random.Random(0)
    keys = ["hot"] * 30 + ["warm"] * 10 + [f"cold {n}" for n in range(50)]
    rows = [
        (rng.choice(keys), rng.choice([None, 1, 1, 2]), number, rng.randint(-5, 9))
        for number in range(900)
    ]

    expected = []
    sorted_rows = sorted(rows, key=lambda row: (row[0], row[1] or 0))
    for _, group in itertools.groupby(sorted_rows, lambda row: row[0]):
        total, previous = 0, None
        for row_number, row in enumerate(group, start=1):
            total += row[3]
            expected.append((*row, row_number, total, previous))
            previous = (row[1],)

    result_df = with_running_totals_and_lags(
        create_local_dataframe(
            spark, rows, "key string, first int, second int, amount int"
        ),
        keys=["key"],
        order=["first", "second"],
        totals={"number": F.lit(1), "total": F.col("amount")},
        previous=["first"],
        min_slice_rows=3,
    )
    assert row_multiset(result_df) == row_multiset(expected)


def test_connected_components_of_chains_and_stars_spanning_batches(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 40})
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 1)
    rng = random.Random(0)
    nodes = [f"{n // 2}\0{n % 2}" for n in range(900)]
    edges = list(itertools.pairwise(nodes[:400])) + [
        (nodes[400], node) for node in nodes[400:600]
    ]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(150)]

    labelled_df = with_component(
        create_local_dataframe(spark, [(node,) for node in nodes], "node string"),
        "node",
        create_local_dataframe(
            spark, rng.sample(edges, len(edges)), "left string, right string"
        ),
    )
    nodes_by_component = defaultdict(set)
    for node, component in labelled_df.collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(nodes, edges)


def test_edges_link_exactly_the_pairs_within_edit_distance_one(spark):
    rng, alphabet, pairs = random.Random(0), "ab1:é\U0001f69a", []

    def generate_edits(text: str, pos: int) -> list[str]:
        prefix, char = text[:pos], rng.choice(alphabet)
        return [
            prefix + char + text[pos:],
            prefix + char + text[pos + 1 :],
            prefix + text[pos + 1 :],
        ]

    for length in [*range(1, 14), 40, 700]:
        text = "".join(rng.choices(alphabet, k=length))
        for pos in range(0, length + 1, 1 + length // 50):
            for edited_once in generate_edits(text, pos):
                edited_twice = rng.choice(
                    generate_edits(edited_once, rng.randint(0, length))
                )
                pairs += [(text, edited_once), (text, edited_twice)]
    pairs = [pair for pair in pairs if all(pair)]

    rows = [
        (f"{pair_id}{side}", pair_id, text)
        for pair_id, pair in enumerate(pairs)
        for side, text in zip("ab", pair)
    ]
    nodes_df = create_local_dataframe(
        spark, rows, "node string, block int, text string"
    )
    edges_df = (
        build_one_edit_edges(nodes_df, "node", "text", ["block"])
        .where("left != right")
        .distinct()
    )
    assert row_multiset(edges_df) == row_multiset(
        (f"{n}a", f"{n}b") for n, p in enumerate(pairs) if within_one_edit(*p)
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_customer_deduplication_matches_pairwise_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    customers = run_sql(
        with_shared_ctes("SELECT * FROM current_customers"), data_dir
    ).to_pylist()
    for row in customers:
        row["name"] = (
            (row["company_name"] or "")
            .encode()
            .lower()
            .translate(None, b" ,.")
            .decode()
        )
    matches = [
        (a["cust_code"], b["cust_code"])
        for a, b in itertools.combinations([row for row in customers if row["name"]], 2)
        if (a["nation"], a["st"]) == (b["nation"], b["st"])
        and within_one_edit(a["name"], b["name"])
    ]
    clusters = reference_connected_components(
        [row["cust_code"] for row in customers], matches
    )
    assert matches
    assert row_multiset(master_duplicate_customers(spark, data_dir)) == row_multiset(
        (code, min(codes), len(codes)) for codes in clusters for code in codes
    )


def test_detects_inconsistent_scd2_history(spark):
    versions = [
        ("sound", day(1), day(3), False),
        ("sound", day(3), None, True),
        ("gap", day(1), day(2), False),
        ("gap", day(3), None, True),
        ("overlap", day(1), None, True),
        ("overlap", day(3), None, True),
        ("current_flag", day(1), None, False),
    ]
    schema = "key string, valid_from date, valid_to date, is_current boolean"
    history_df = create_local_dataframe(spark, versions, schema)
    violations_df = find_inconsistent_versions(history_df, ["key"]).select(
        "key", "problem"
    )
    assert row_multiset(violations_df) == row_multiset(
        (name, name) for name in ("gap", "overlap", "current_flag")
    )
    with pytest.raises(InconsistentHistory):
        require_consistent_history(history_df, ["key"])
