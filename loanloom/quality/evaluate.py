"""Evaluate a whole test suite in a few passes instead of one query per test.

Rules that compare values across rows share one pass over a narrow projection of all tables, which
shuffles each key once regardless of how many rules use it. Values are pre-aggregated map-side, so
hot keys and large numbers of failures add no cost. Rules that count rows are evaluated in the same
pass or, for tables it does not read, as aggregates of a single scan that shuffles no rows.
"""

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.concurrency import run_concurrently
from loanloom.functions.conditions import any_of, all_not_null
from loanloom.operators.joins import lookup, union_all, anti_join
from loanloom.operators.timelines import to_changelog, merge_adjacent_intervals
from loanloom.quality.rules import (
    AcceptedValues,
    KeyRule,
    Relationship,
    RowRule,
    Rule,
    Suite,
    Unique,
)

# A (table name, rule) pair.
_Check = tuple[str, Rule]


class FailureCount(NamedTuple):
    """The failure count of one rule on the table `model`."""

    model: str
    rule: Rule
    failures: int


def _compares_values(rule: Rule) -> bool:
    return isinstance(rule, (KeyRule, AcceptedValues))


def _applicability_condition(rule: KeyRule) -> Column:
    return all_not_null(*rule.key) & F.expr(rule.where)


def _count_row_failures(rows: DataFrame, rules: Sequence[Rule]) -> dict[Rule, int]:
    row_rules = [rule for rule in rules if not _compares_values(rule)]
    counts = (
        row_rules
        and rows.agg(*(F.count_if(rule.is_broken()) for rule in row_rules)).first()
    )
    return dict(zip(row_rules, counts, strict=True))


class _ValueSource(NamedTuple):
    """The values a rule checks in a table. Values are only compared within the same `domain`."""

    domain: str
    table: str
    rule: KeyRule | AcceptedValues

    def of_row(self) -> Column:
        """Return the row's value as a string, or null if the rule does not count the row."""
        if isinstance(self.rule, AcceptedValues):
            return F.when(self.rule.is_broken(), F.col(self.rule.column).cast("string"))
        key_cols = [F.col(name).cast("string") for name in self.rule.key]
        serialized_key = (
            key_cols[0] if len(key_cols) == 1 else F.to_json(F.array(*key_cols))
        )
        return F.when(_applicability_condition(self.rule), serialized_key)


class _RowViolations(NamedTuple):
    """The `rules` each row of a table violates, encoded as a value for the shared aggregation."""

    domain: str
    table: str
    rules: tuple[RowRule, ...]

    def of_row(self) -> Column:
        """Return the comma-separated indexes of the rules the row violates."""
        indexes = (
            F.when(rule.is_broken(), str(i)) for i, rule in enumerate(self.rules)
        )
        return F.concat_ws(",", *indexes)

    def include(self, rule: RowRule) -> Column:
        """Return whether the encoded `value` column lists the rule as violated."""
        return F.find_in_set(F.lit(str(self.rules.index(rule))), "value") > 0


def _get_value_sources(
    model: str, rule: KeyRule | AcceptedValues
) -> list[_ValueSource]:
    """Return the rule's value source, followed by its parent's if it has one.

    Rules on the same key get equal sources, so they can be deduplicated.
    """
    domain = f"{model}.{rule.column}"
    if isinstance(rule, AcceptedValues):
        return [_ValueSource(domain, model, rule)]
    key_rule = KeyRule(rule.column, where=rule.where)
    if not isinstance(rule, Relationship):
        return [_ValueSource(domain, model, key_rule)]
    (parent_source,) = _get_value_sources(
        rule.parent, KeyRule(",".join(rule.parent_key))
    )
    return [_ValueSource(parent_source.domain, model, key_rule), parent_source]


def _failure_count_expr(
    rule: Rule, rows: Column, parent_rows: Column | None = None
) -> Column:
    """Return a rule's failure count for one value, given that value's row counts."""
    if isinstance(rule, Relationship):
        return F.when(parent_rows == 0, rows).otherwise(0)
    return (rows > 1 if isinstance(rule, Unique) else rows > 0).cast("long")


class _ComparisonPlan:
    """A single-pass plan for evaluating all rules that compare values across rows.

    With `with_row_rules`, it also evaluates the remaining rules of the tables it reads.
    """

    def __init__(self, suite: Suite, with_row_rules: bool = False):
        checks = [(model, rule) for model, rules in suite.items() for rule in rules]
        self.needed = {
            check: _get_value_sources(*check)
            for check in checks
            if _compares_values(check[1])
        }
        if with_row_rules:
            for model in sorted(
                {source.table for source in chain(*self.needed.values())}
            ):
                rules = tuple(
                    rule for rule in suite.get(model, ()) if not _compares_values(rule)
                )
                self.needed |= {
                    (model, rule): [_RowViolations(model, model, rules)]
                    for rule in rules
                }
        self._kinds = list(dict.fromkeys(chain(*self.needed.values())))

    def _domain(self, source: _ValueSource | _RowViolations) -> int:
        return [other.domain for other in self._kinds].index(source.domain)

    def _kind(self, source: _ValueSource | _RowViolations) -> int:
        """Return the source's index within its domain, so extra domains add no count columns."""
        return [other for other in self._kinds if other.domain == source.domain].index(
            source
        )

    def columns(self) -> dict[str, dict[str, Column]]:
        """Return the value expressions that `tally` needs, keyed by table and column name."""
        columns = {}
        for index, source in enumerate(self._kinds):
            columns.setdefault(source.table, {})[f"_value_{index}"] = source.of_row()
        return columns

    def tally(
        self, tables: Mapping[str, DataFrame], weight: Column, *group_cols: str
    ) -> DataFrame:
        """Sum row weights per `domain` and `value`, with one `rows_<kind>` column per kind."""

        def unpivot_values(table: str) -> DataFrame:
            structs = (
                F.struct(
                    F.lit(self._domain(source)).alias("domain"),
                    F.lit(self._kind(source)).alias("kind"),
                    F.col(f"_value_{index}").alias("value"),
                )
                for index, source in enumerate(self._kinds)
                if source.table == table
            )
            return tables[table].select(
                *group_cols, weight.alias("weight"), F.inline(F.array(*structs))
            )

        sums = (
            F.sum(F.when(F.col("kind") == kind, F.col("weight")).otherwise(0)).alias(
                f"rows_{kind}"
            )
            for kind in sorted(set(map(self._kind, self._kinds)))
        )
        values_df = union_all(
            map(unpivot_values, sorted({source.table for source in self._kinds}))
        )
        return (
            values_df.where(all_not_null("value"))
            .groupBy("domain", "value", *group_cols)
            .agg(*sums)
        )

    def failures(self, get_row_count: Callable[[str], Column]) -> list[Column]:
        """Return one expression per rule for its failure count on a single value.

        `get_row_count` maps the name of a `tally` count column to a row count expression.
        """

        def build_failure_expr(
            rule: Rule, source: _ValueSource | _RowViolations, *parents: _ValueSource
        ) -> Column:
            row_counts = [
                get_row_count(f"rows_{self._kind(s)}") for s in (source, *parents)
            ]
            in_domain = F.col("domain") == self._domain(source)
            if isinstance(source, _RowViolations):
                return F.when(
                    in_domain & source.include(rule), row_counts[0]
                ).otherwise(0)
            return F.when(in_domain, _failure_count_expr(rule, *row_counts)).otherwise(
                0
            )

        return [
            build_failure_expr(rule, *sources)
            for (_, rule), sources in self.needed.items()
        ]


def _count_value_failures(
    tables: Mapping[str, DataFrame], comparison: _ComparisonPlan
) -> dict[_Check, int]:
    if not comparison.needed:
        return {}
    value_dfs = {
        name: tables[name].withColumns(cols)
        for name, cols in comparison.columns().items()
    }
    totals = (
        comparison.tally(value_dfs, F.lit(1))
        .agg(*map(F.sum, comparison.failures(F.col)))
        .first()
    )
    return {
        check: total or 0
        for check, total in zip(comparison.needed, totals, strict=True)
    }


def count_failures(tables: Mapping[str, DataFrame], suite: Suite) -> list[FailureCount]:
    """Count the failures of each rule, reading each table once."""
    if not suite:
        return []
    comparison = _ComparisonPlan(suite, with_row_rules=True)
    remaining_rules = {
        model: [rule for rule in rules if (model, rule) not in comparison.needed]
        for model, rules in suite.items()
    }
    value_failures, *row_failures_per_table = run_concurrently(
        next(iter(tables.values())).sparkSession,
        [
            partial(_count_value_failures, tables, comparison),
            *(
                partial(_count_row_failures, tables[model], rules)
                for model, rules in remaining_rules.items()
            ),
        ],
    )
    return [
        FailureCount(
            model,
            rule,
            row_failures[rule] if rule in row_failures else value_failures[model, rule],
        )
        for (model, rules), row_failures in zip(
            suite.items(), row_failures_per_table, strict=True
        )
        for rule in rules
    ]


def _sum_daily_deltas(
    df: DataFrame, checks: Sequence[_Check], delta_exprs: Sequence[Column]
) -> dict:
    """Return the net change in failure count, keyed by (check, day)."""
    if not checks:
        return {}
    deltas_df = df.select(
        "day", *(expr.alias(f"step_{i}") for i, expr in enumerate(delta_exprs))
    )
    daily_sums = deltas_df.groupBy("day").sum().collect()
    return {
        (check, day): delta
        for day, *deltas in daily_sums
        for check, delta in zip(checks, deltas)
    }


def _compute_row_rule_deltas(
    changes: DataFrame, model: str, rules: Sequence[Rule]
) -> dict:
    row_rules = [rule for rule in rules if not _compares_values(rule)]
    delta_exprs = [
        F.when(rule.is_broken(), F.col("sign")).otherwise(0) for rule in row_rules
    ]
    return _sum_daily_deltas(
        changes, [(model, rule) for rule in row_rules], delta_exprs
    )


def _compute_value_rule_deltas(
    timelines: Mapping[str, DataFrame], suite: Suite
) -> dict:
    comparison = _ComparisonPlan(suite)
    if not comparison.needed:
        return {}
    changelogs = {
        name: to_changelog(
            merge_adjacent_intervals(timelines[name].withColumns(cols), list(cols))
        )
        for name, cols in comparison.columns().items()
    }
    counts_df = comparison.tally(changelogs, F.col("sign"), "day")
    changed_df = counts_df.where(
        any_of(F.col(c) != 0 for c in counts_df.columns if c.startswith("rows_"))
    )
    # After aggregation, each value has at most one row per day, however many source rows hold it.
    running_window = Window.partitionBy("domain", "value").orderBy("day")
    failures_after = comparison.failures(lambda name: F.sum(name).over(running_window))
    failures_before = comparison.failures(
        lambda name: F.sum(name).over(running_window) - F.col(name)
    )
    delta_exprs = [
        new - old for new, old in zip(failures_after, failures_before, strict=True)
    ]
    return _sum_daily_deltas(changed_df, comparison.needed, delta_exprs)


def count_daily_failures(
    timelines: Mapping[str, DataFrame], suite: Suite, days: Sequence[dt.date]
) -> dict[dt.date, list[FailureCount]]:
    """Compute the `count_failures` result as of each day, in two passes over the tables.

    Each row contributes +1 on its first valid day and -1 after its last, so the cost scales with
    the number of changes rather than the number of days.
    """
    changelogs = {name: to_changelog(df) for name, df in timelines.items()}
    results = run_concurrently(
        next(iter(timelines.values())).sparkSession,
        [
            partial(_compute_value_rule_deltas, timelines, suite),
            *(
                partial(_compute_row_rule_deltas, changelogs[model], model, rules)
                for model, rules in suite.items()
            ),
        ],
    )
    deltas = {(model, rule): {} for model, rules in suite.items() for rule in rules}
    for (check, day), delta in chain.from_iterable(
        result.items() for result in results
    ):
        deltas[check][day] = delta

    def count_as_of(day: dt.date, check: _Check) -> FailureCount:
        return FailureCount(
            *check,
            sum(
                delta
                for change_day, delta in deltas[check].items()
                if change_day <= day
            ),
        )

    return {day: [count_as_of(day, check) for check in deltas] for day in days}


def failing_rows(tables: Mapping[str, DataFrame], model: str, rule: Rule) -> DataFrame:
    """Return the rows of the table `model` that violate the rule, with all their columns."""
    if isinstance(rule, RowRule):
        return tables[model].where(rule.is_broken())
    df = tables[model].where(_applicability_condition(rule))
    if isinstance(rule, Relationship):
        parent_keys_df = tables[rule.parent].select(rule.parent_key).toDF(*rule.key)
        return anti_join(df, parent_keys_df, rule.key)
    counts_df = df.groupBy(rule.key).agg(F.count("*").alias("rows"))
    return lookup(df, counts_df.where(F.col("rows") > 1), rule.key, "left_semi").select(
        df.columns
    )


def collect_failing_rows(
    tables: Mapping[str, DataFrame], model: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return the failing rows of the table `model`, once per violated rule.

    `test`, `column_name` and `severity` identify the rule. All row-level rules share one scan.
    """

    def build_label(rule: Rule) -> Column:
        fields = {
            "test": rule.test,
            "column_name": rule.column,
            "severity": rule.severity,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def explode_labels(rows: DataFrame, labels: Sequence[Column]) -> DataFrame:
        return rows.select("*", F.inline(F.array(*labels))).where(
            F.col("test").isNotNull()
        )

    key_rules = [rule for rule in rules if isinstance(rule, KeyRule)]
    dfs = [
        explode_labels(failing_rows(tables, model, rule), [build_label(rule)])
        for rule in key_rules
    ]
    if row_rules := [rule for rule in rules if isinstance(rule, RowRule)]:
        failing_df = tables[model].where(any_of(rule.is_broken() for rule in row_rules))
        dfs.append(
            explode_labels(
                failing_df, [F.when(r.is_broken(), build_label(r)) for r in row_rules]
            )
        )
    return union_all(dfs)
