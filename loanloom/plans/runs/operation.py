"""Scheduled incremental daily runs, starting from the inherited curated tables.

Each day has its own run, which stops at the first step that fails:

1. `check_feeds` verifies that every feed due that day has delivered. If not, the data that has
   landed is deferred to the next run that passes this check.
2. Loan deliveries at or before the watermark are dropped. Rows that fail a row-level rule or have a
   duplicate id are quarantined, and the rest are upserted into loans and customers. Then
   `test_structured` runs.
3. Loans and links are replaced by id, and accounts and customers are merged. Then `test_curated`
   runs, which also covers the monthly sales. It fails if an account's customer has not arrived yet.
4. The monthly sales are published.

A single failing row fails a test. Even so, a date range is not processed one day at a time: tables
are represented as timelines (see `operators.timelines`), each day's failures are counted in a
single pass, and only the final snapshots are written. The result is the same regardless of how the
date range is split across calls.
"""

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.concurrency import run_concurrently
from loanloom.functions.dates import to_business_day
from loanloom.functions.money import safe_divide
from loanloom.operators import timelines
from loanloom.operators.deliveries import DELIVERY_KEY, previous_watermark
from loanloom.operators.joins import broadcast_if_small, lookup, union_all
from loanloom.operators.latest import RECORD_ORDER, restore_source_timestamps
from loanloom.operators.timelines import (
    ALWAYS,
    FOREVER,
    as_of,
    to_static_timeline,
    build_top_row_timeline,
    materialize_timeline,
    merge_adjacent_intervals,
    overlay_timelines,
    with_end_dates,
)
from loanloom.plans.curated.accounts import owner_priority_order
from loanloom.plans.curated.customers import CUSTOMER_COLUMNS, with_place_names
from loanloom.plans.curated.loans import exposure, sort_by_account
from loanloom.plans.feeds import CUSTOMERS, LOAN_SYSTEMS, SOURCES, Feeds, Source
from loanloom.plans.layout import (
    REFERENCE_TABLES,
    CURATED,
    PRIOR_TABLES,
    SALES_VIEW,
    CuratedTables,
    open_warehouse_with_prior_tables,
    results_table,
)
from loanloom.plans.period import (
    FIRST_DAY,
    RUN_DATE,
    date_range,
    get_scheduled_run_time,
)
from loanloom.plans.runs.log import FAILED, SKIPPED, SUCCESS
from loanloom.plans.runs.takeover import migrate_curated_tables
from loanloom.plans.sales.facts import (
    GROUP,
    SEGMENT_COLUMNS,
    get_customer_segments,
    with_sales_columns,
)
from loanloom.plans.sales.links import build_linked_sales
from loanloom.plans.sales.monthly import publish_stored_sales
from loanloom.plans.structured.customers import load_code_lists
from loanloom.plans.suites import (
    curated_suite,
    loan_rules,
    reportable_customer_rules,
    sales_rules,
    structured_suite,
)
from loanloom.quality.evaluate import count_daily_failures
from loanloom.quality.gate import (
    GateBlocked,
    filter_errors,
    build_result,
    store_results,
)
from loanloom.quality.rules import Suite
from loanloom.quality.screening import IS_VALID, mark_duplicates, with_broken_rules
from loanloom.sources.literal import create_local_dataframe
from loanloom.sources.schemas import INPUT_TABLES
from loanloom.sources.warehouse import Warehouse

JOURNAL = "runs/daily_journal"
GATES = ("check_feeds", "test_structured", "test_curated")

_TABLES = (*(source.table for source in SOURCES), *CURATED)
_VALIDITY_COLUMNS = ["since", "until"]
_COUNTS = ("late_rows", "quarantined_rows", "loaded_rows")
_JOURNAL_SCHEMA = ", ".join(
    [
        "run_date date",
        *(f"{gate} string" for gate in GATES),
        "sales_published boolean, cause string",
        *(f"{name} long" for name in _COUNTS),
    ]
)

# Timelines keyed by table name, and the (gate, cause) of each failed run keyed by run date.
_Timelines = Mapping[str, DataFrame]
_FailuresByDate = dict[dt.date, tuple[str, str]]


def quarantine_table(source: Source) -> str:
    """Return the name of the table that holds the source's rows quarantined by the daily runs."""
    return f"quarantine/{source.feed}"


def _first_day_on_or_after(days: Sequence[dt.date], date_col: Column) -> Column:
    """Return the first of the ascending `days` on or after `date_col`, or null if there is none."""
    next_days = [
        next(d for d in days if d >= day) for day in date_range(days[0], days[-1])
    ]
    next_days_array = F.split(F.lit(" ".join(map(str, next_days))), " ").cast(
        "array<date>"
    )
    return F.when(date_col <= days[0], days[0]).otherwise(
        F.get(next_days_array, F.datediff(date_col, F.lit(days[0])))
    )


def _not_null_indicator(column_name: str) -> Column:
    return F.col(column_name).isNotNull().cast("long")


def _build_sales_timeline(tables: CuratedTables[DataFrame]) -> DataFrame:
    """Build a timeline of the monthly sales groups, with only the detail that the view's tests need.

    The tests only check that counts are positive and dates are not null, so plain counts replace
    distinct counts, and the interval's start date is a placeholder for the date columns.
    """
    customers = timelines.narrowed(
        get_customer_segments(tables.customer, *_VALIDITY_COLUMNS),
        ["customer", *SEGMENT_COLUMNS],
    )
    owners = timelines.left_join(
        timelines.narrowed(tables.account, ["account_id", "customer_id"]),
        customers.withColumn("customer_id", F.col("customer")),
        "customer_id",
    ).select(
        "account_id",
        *SEGMENT_COLUMNS,
        _not_null_indicator("customer").alias("unique_customers"),
        *_VALIDITY_COLUMNS,
    )

    # Most loan records change no column that the view uses, so merge intervals before each shuffle.
    measures = ["loan_count", "dated", "exposure", "amounts"]
    tracked_columns = ["origination_month", "loan_product", *measures]
    loans = with_sales_columns(tables.loan, "exposure_amount").withColumns(
        {
            "loan_count": _not_null_indicator("loan_id"),
            "dated": _not_null_indicator("batch_date"),
        }
    )
    links = merge_adjacent_intervals(tables.account_loan, ["loan_id", "account_id"])
    linked_loans = timelines.left_join(
        merge_adjacent_intervals(loans, ["loan_id", *tracked_columns]), links, "loan_id"
    )
    linked_loans = linked_loans.sortWithinPartitions("loan_id", F.desc("since"))
    linked_loans = merge_adjacent_intervals(
        linked_loans, ["account_id", *tracked_columns]
    )
    facts = timelines.left_join(
        linked_loans, materialize_timeline(owners), "account_id"
    )

    measure_exprs = {"facts": F.lit(1)} | {
        name: F.col(name) for name in (*measures, "unique_customers")
    }
    group_totals = timelines.running_totals(facts, GROUP, measure_exprs).where(
        F.col("facts") > 0
    )
    return group_totals.withColumns(
        {
            "total_exposure": F.when(F.col("amounts") > 0, F.col("exposure")),
            "avg_exposure": safe_divide(F.col("exposure"), F.col("amounts")),
            "batch_date": F.when(F.col("dated") > 0, F.col("since")),
            "ingestion_ts": F.col("since"),
        }
    )


@dataclass
class MultiDayRun:
    """The daily runs for consecutive `days`, starting from the table versions in `opening`.

    Deliveries due on or before `loaded_through` have already been processed by earlier runs.
    """

    warehouse: Warehouse
    feeds: Feeds
    days: list[dt.date]
    opening: Mapping[str, int]
    loaded_through: dt.date
    await_customers: bool

    def execute(self) -> None:
        """Process all days, write the final table snapshots, and append a journal entry per day."""
        deliveries = broadcast_if_small(self._deliveries())
        failures = self._check_feeds(deliveries)
        load_days, row_counts = [day for day in self.days if day not in failures], {}
        if load_days:
            structured, row_counts = self._load(deliveries, load_days)
            failures |= self._gate(
                "structured", structured, structured_suite(load_days[-1]), load_days
            )
            self._build_on(structured, load_days[-1], failures)

        def build_journal_entry(day: dt.date) -> tuple:
            failed_gate, cause = failures.get(day, (None, None))
            n_passed = GATES.index(failed_gate) if failed_gate else len(GATES)
            statuses = [*[SUCCESS] * n_passed, FAILED, *[SKIPPED] * len(GATES)][
                : len(GATES)
            ]
            return (
                day,
                *statuses,
                failed_gate is None,
                cause,
                *row_counts.get(day, [0] * len(_COUNTS)),
            )

        self.warehouse.table(JOURNAL).append(
            create_local_dataframe(
                self.warehouse.spark,
                map(build_journal_entry, self.days),
                _JOURNAL_SCHEMA,
            ).coalesce(1),
            next_day=str(self.days[-1] + dt.timedelta(days=1)),
            loaded_through=str(max([self.loaded_through, *load_days])),
        )

    def _deliveries(self) -> DataFrame:
        """Return one row per delivery, with its `is_late` flag and earliest run date (`due`)."""
        feed_rows = union_all(
            self.feeds.raw(source).select(
                F.lit(source.feed).alias("feed"),
                *DELIVERY_KEY,
                F.col("batch_date")
                .isin(self.feeds.withdrawn_days(source))
                .alias("corrects"),
            )
            for source in SOURCES
        )
        is_behind_watermark = (F.col("batch_date") <= previous_watermark()).eqNullSafe(
            True
        )
        delivery_counts = feed_rows.groupBy(feed_rows.columns).count()
        return delivery_counts.withColumns(
            {
                "is_late": is_behind_watermark
                & (F.col("feed") != CUSTOMERS.feed)
                & ~F.col("corrects"),
                "due": F.greatest(to_business_day(F.col("ingestion_ts")), "batch_date"),
            }
        )

    def _check_feeds(self, deliveries: DataFrame) -> _FailuresByDate:
        on_time_deliveries = deliveries.where(F.col("due") == F.col("batch_date"))
        received_batches = set(
            on_time_deliveries.select("feed", "batch_date").distinct().collect()
        )
        failures = {}
        for day in self.days:
            expected_feeds = [source.feed for source in SOURCES if source.is_due(day)]
            if missing_feeds := [
                feed for feed in expected_feeds if (feed, day) not in received_batches
            ]:
                failures[day] = (
                    "check_feeds",
                    f"no delivery from {', '.join(missing_feeds)}",
                )
        return failures

    def _screen(
        self,
        source: Source,
        deliveries: DataFrame,
        days: list[dt.date],
        awaited: DataFrame | None = None,
    ) -> DataFrame:
        """Return the source's stored rows and those ingested on `days`, with their `broken_rules`.

        `since` is the date of the run that loads a row. A valid row is current from then `until` a
        newer one supersedes it. Duplicates and end dates are computed in the same shuffle, so full
        rows are shuffled only once.
        """
        source_deliveries = deliveries.where(F.col("feed") == source.feed).select(
            *DELIVERY_KEY, "due"
        )
        min_batch_date = (
            source_deliveries.agg(F.min("batch_date")).first()[0] or FOREVER
        )
        df = self.feeds.rows(source).where(F.col("batch_date") >= min_batch_date)
        columns = df.columns
        rules = (
            reportable_customer_rules() if source is CUSTOMERS else loan_rules(source)
        )
        df = with_broken_rules(
            df.join(source_deliveries, list(DELIVERY_KEY)).select(*columns, "due"),
            rules,
        )
        due_date = F.col("due")
        if awaited is not None:
            df, due_date = _defer_loans_until_customer_valid(df, awaited)

        df = df.withColumn("is_stored", F.lit(False))
        if (stored_df := self._stored(source.table)) is not None:
            flags = {
                "broken_rules": F.array().cast("array<string>"),
                "is_stored": F.lit(True),
            }
            stored_df = (
                restore_source_timestamps(stored_df).select(columns).withColumns(flags)
            )
            df = df.unionByName(stored_df, allowMissingColumns=True)
        load_date = F.when(
            due_date > self.loaded_through, _first_day_on_or_after(days, due_date)
        )
        valid_from = F.when(F.col("is_stored"), ALWAYS).otherwise(load_date)

        def with_validity_intervals(flagged_df: DataFrame) -> DataFrame:
            dated_df = flagged_df.withColumn(
                "since", F.when(F.expr(IS_VALID), valid_from)
            )
            return with_end_dates(dated_df, source.key, [*map(F.desc, RECORD_ORDER)])

        dedup_keys = ["is_stored", *DELIVERY_KEY, source.key]
        validated_df = mark_duplicates(
            df, dedup_keys, [F.desc("record_id")], then=with_validity_intervals
        )
        return materialize_timeline(
            validated_df.select(
                *columns, "due", "broken_rules", valid_from.alias("since"), "until"
            )
        )

    def _load(
        self, deliveries: DataFrame, days: list[dt.date]
    ) -> tuple[_Timelines, dict]:
        """Quarantine invalid rows, and return the structured timelines and the daily row counts."""
        dated_deliveries = deliveries.withColumn(
            "since", _first_day_on_or_after(days, F.col("due"))
        )
        is_new = (F.col("due") > self.loaded_through) & F.col("since").isNotNull()

        # A loan row deferred until its customer arrives can come from any earlier delivery.
        accepted_deliveries = (
            dated_deliveries if self.await_customers else dated_deliveries.where(is_new)
        ).where("NOT is_late")
        validate = partial(self._screen, deliveries=accepted_deliveries, days=days)
        if self.await_customers:
            customers = validate(CUSTOMERS)
            loan_dfs = self._together(
                partial(validate, s, awaited=customers) for s in LOAN_SYSTEMS
            )
        else:
            *loan_dfs, customers = self._together(partial(validate, s) for s in SOURCES)
        is_effective = F.expr(IS_VALID) & (F.col("since") < F.col("until"))
        structured = {
            source.table: df.where(is_effective).drop("due", "broken_rules")
            for source, df in zip(SOURCES, (*loan_dfs, customers), strict=True)
        }
        is_newly_ingested = F.col("since") > ALWAYS
        ingested_dfs = [
            df.where(is_newly_ingested).drop("due", "until")
            for df in (*loan_dfs, customers)
        ]

        def quarantine_invalid_rows(source: Source, df: DataFrame) -> None:
            invalid_df = df.where(f"NOT {IS_VALID}").withColumnRenamed(
                "since", "run_date"
            )
            self.warehouse.table(quarantine_table(source)).replace_keys(
                invalid_df, ["record_id"]
            )

        def count_rows_by_day() -> dict:
            late_deliveries = dated_deliveries.where(
                is_new & F.col("is_late")
            ).withColumnRenamed("count", _COUNTS[0])
            combined_df = union_all(
                [late_deliveries.select("since", _COUNTS[0]), *ingested_dfs], pad=True
            )
            violation_count = F.array_size("broken_rules")
            aggregations = (
                F.sum(_COUNTS[0]),
                F.count_if(violation_count > 0),
                F.count_if(violation_count == 0),
            )
            daily_counts = combined_df.groupBy("since").agg(*aggregations).collect()
            return {day: [n or 0 for n in counts] for day, *counts in daily_counts}

        quarantine_tasks = [
            partial(quarantine_invalid_rows, *pair)
            for pair in zip(SOURCES, ingested_dfs, strict=True)
        ]
        row_counts, *_ = self._together([count_rows_by_day, *quarantine_tasks])
        return structured, row_counts

    def _build_on(
        self, structured: _Timelines, last_load_date: dt.date, failures: _FailuresByDate
    ) -> None:
        """Build and test the curated layer for the days that have not failed, and write all tables."""
        snapshots = {
            name: as_of(timeline, last_load_date)
            for name, timeline in structured.items()
        }
        tasks = [partial(load_code_lists, self.warehouse, self.feeds)]
        if passing_days := [day for day in self.days if day not in failures]:
            curated = self._curate(structured, passing_days)
            tables_to_test = dict(zip(CURATED, curated)) | {
                SALES_VIEW: _build_sales_timeline(curated)
            }
            suite = {**curated_suite(passing_days[-1]), SALES_VIEW: sales_rules()}
            failures |= self._gate("curated", tables_to_test, suite, passing_days)
            snapshots |= {
                name: as_of(timeline, passing_days[-1])
                for name, timeline in zip(CURATED, curated)
            }
            snapshots[CURATED.account_loan] = sort_by_account(
                snapshots[CURATED.account_loan]
            )
        if passing_days := [day for day in self.days if day not in failures]:
            curated_snapshot = CuratedTables(
                *(as_of(timeline, passing_days[-1]) for timeline in curated)
            )
            sales = build_linked_sales(
                curated_snapshot, get_scheduled_run_time(passing_days[-1])
            )
            tasks.append(partial(publish_stored_sales, self.warehouse, sales))
        self._together([*tasks, partial(self.warehouse.replace_all, snapshots)])

    def _curate(
        self, structured: _Timelines, days: list[dt.date]
    ) -> CuratedTables[DataFrame]:
        """Build the timelines of the curated tables, which change only on the given days.

        Loans absent from all feeds, such as closed loans, are retained. An account keeps the
        customer from its latest loan record, even if that loan has since moved to another account.
        """

        def align_to_run_days(table_name: str) -> DataFrame:
            bounds = {
                bound: F.coalesce(
                    _first_day_on_or_after(days, F.col(bound)), F.lit(FOREVER)
                )
                for bound in _VALIDITY_COLUMNS
            }
            return (
                structured[table_name]
                .withColumns(bounds)
                .where(F.col("since") < F.col("until"))
            )

        def overlay_on_stored(
            table_name: str, updates: DataFrame, key: str
        ) -> DataFrame:
            stored_timeline = to_static_timeline(self._stored(table_name))
            return overlay_timelines(
                stored_timeline, updates.select(stored_timeline.columns), key
            )

        loans = union_all(align_to_run_days(system.table) for system in LOAN_SYSTEMS)
        loans = loans.withColumn("exposure_amount", exposure("limit"))
        customers = with_place_names(
            align_to_run_days(CUSTOMERS.table), *map(self.feeds.table, REFERENCE_TABLES)
        )
        accounts = self._stored(CURATED.account).withColumn("since", F.lit(ALWAYS))
        account_records = accounts.unionByName(loans.select(accounts.columns))
        customers = customers.select(*CUSTOMER_COLUMNS, *_VALIDITY_COLUMNS)
        tasks = CuratedTables(
            partial(overlay_on_stored, CURATED.loan, loans, "loan_id"),
            partial(overlay_on_stored, CURATED.account_loan, loans, "loan_id"),
            lambda: materialize_timeline(
                build_top_row_timeline(
                    account_records, "account_id", owner_priority_order()
                )
            ),
            partial(overlay_on_stored, CURATED.customer, customers, "customer_id"),
        )
        return CuratedTables(*self._together(tasks))

    def _gate(
        self, layer: str, tables: _Timelines, suite: Suite, days: list[dt.date]
    ) -> _FailuresByDate:
        """Evaluate the suite for each day, store the results, and return the failures by date.

        One suite applies to all days because no row is loaded before its batch date or has a start
        date after it.
        """
        failure_counts = count_daily_failures(tables, suite, days)
        results = {
            day: [build_result(*count) for count in failure_counts[day]] for day in days
        }
        store_results(self.warehouse.table(results_table(layer)), results)
        errors_by_day = {
            day: errors for day in days if (errors := filter_errors(results[day]))
        }
        return {
            day: (f"test_{layer}", str(GateBlocked(errors)))
            for day, errors in errors_by_day.items()
        }

    def _stored(self, table_name: str) -> DataFrame | None:
        return self.warehouse.table(table_name).read_if_exists(self.opening[table_name])

    def _together(self, tasks: Iterable[Callable[[], object]]) -> list:
        return run_concurrently(self.warehouse.spark, tasks)


def _defer_loans_until_customer_valid(
    loans: DataFrame, customers: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the loans and a due date that defers valid rows to their customer's first valid row."""
    first_valid_dates = (
        customers.where(IS_VALID)
        .groupBy("customer_id")
        .agg(F.min("due").alias("known"))
    )
    deferred_date = F.greatest("due", F.coalesce("known", F.lit(FOREVER)))
    due_date = F.when(F.expr(IS_VALID), deferred_date).otherwise(F.col("due"))
    return lookup(loans, first_valid_dates, ["customer_id"]), due_date


def _record_opening_versions(
    warehouse: Warehouse, first_day: dt.date
) -> dict[str, int]:
    """Record the table versions a call starts from, so that a failed call can retry from them."""
    journal = warehouse.table(JOURNAL)
    if not journal.version():
        inherited = {name: warehouse.table(name).version() for name in CURATED}
        journal.replace(
            create_local_dataframe(warehouse.spark, [], _JOURNAL_SCHEMA),
            inherited=inherited,
        )
    metadata = journal.last_notes()
    if "inherited" in metadata:
        inherited = (
            warehouse.table(name).read_if_exists(version)
            for name, version in metadata["inherited"].items()
        )
        tables = (
            (
                create_local_dataframe(warehouse.spark, [], INPUT_TABLES[prior_table])
                if df is None
                else df
            )
            for prior_table, df in zip(PRIOR_TABLES, inherited, strict=True)
        )
        migrate_curated_tables(warehouse, CuratedTables(*tables), first_day)
    if "opening" not in metadata:
        metadata["opening"] = {
            name: warehouse.table(name).version() for name in _TABLES
        }
        journal.annotate(opening=metadata["opening"])
    return metadata["opening"]


def scheduled_daily_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: dt.date = FIRST_DAY,
    last_day: dt.date = RUN_DATE,
    await_customers: bool = False,
) -> DataFrame:
    """Run the daily loads with blocking quality gates, and return the journal of daily statuses.

    An existing warehouse resumes after the last day in its journal. Each day's test results are
    stored, as are the inherited and delivered rows that were quarantined. With `await_customers`, a
    loan row is deferred until its customer is loaded, instead of blocking every run until then.
    """
    warehouse = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)
    journal = warehouse.table(JOURNAL)
    start_date, loaded_through = (
        dt.date.fromisoformat(journal.notes().get(key, str(default)))
        for key, default in (("next_day", first_day), ("loaded_through", ALWAYS))
    )
    if days := date_range(start_date, last_day):
        opening_versions = _record_opening_versions(warehouse, start_date)
        MultiDayRun(
            warehouse, feeds, days, opening_versions, loaded_through, await_customers
        ).execute()
    return journal.read()
