"""Source system definitions and access to their feeds in the canonical schema."""

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.functions.conditions import any_of
from loanloom.functions.dates import timestamp_ntz_literal
from loanloom.operators.deliveries import filter_to_latest_delivery
from loanloom.operators.joins import union_all
from loanloom.operators.latest import latest_per_key, latest_per_period
from loanloom.operators.mapping import ColumnMapping, apply_mapping
from loanloom.sources import schemas
from loanloom.sources.raw import read_table
from loanloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Source:
    """An upstream system that delivers data to the warehouse."""

    feed: str
    csv_folder: str
    fields: StructType
    mapping: ColumnMapping
    key: str
    table: str
    due_hour: int
    delivers_daily: bool

    def is_due(self, day: dt.date, all_daily: bool = False) -> bool:
        """Return whether a delivery is expected for `day`, on a daily or month-end schedule."""
        return all_daily or self.delivers_daily or (day + dt.timedelta(days=1)).day == 1


@dataclass(frozen=True)
class LoanSystem(Source):
    """A source system for a single loan product."""

    product: str
    id_pattern: str
    revolving: bool

    @property
    def code(self) -> str:
        """The value of `source_system` on this system's rows."""
        return self.mapping.constants["source_system"]


TERM_LOANS = LoanSystem(
    feed="term_loan_feed",
    csv_folder="term_loans",
    fields=schemas.TERM_LOAN_FIELDS,
    mapping=ColumnMapping(schemas.STRUCTURED_LOAN, constants={"source_system": "A"}),
    key="loan_id",
    table="structured/term_loans",
    due_hour=22,
    delivers_daily=True,
    product="TERM_LOAN",
    id_pattern="L-A-[0-9]{4,}",
    revolving=False,
)
FACILITIES = LoanSystem(
    feed="facility_feed",
    csv_folder="facilities",
    fields=schemas.FACILITY_FIELDS,
    mapping=ColumnMapping(
        schemas.STRUCTURED_LOAN,
        renames={
            "facility_id": "loan_id",
            "acct_id": "account_id",
            "open_date": "origination_date",
            "product_type": "loan_product",
            "credit_limit": "loan_amount",
        },
        constants={"source_system": "B"},
    ),
    key="loan_id",
    table="structured/facilities",
    due_hour=23,
    delivers_daily=True,
    product="REVOLVER",
    id_pattern="F-B-[0-9]{4,}",
    revolving=True,
)
CUSTOMERS = Source(
    feed="customer_feed",
    csv_folder="customers",
    fields=schemas.CUSTOMER_FIELDS,
    mapping=ColumnMapping(
        schemas.STRUCTURED_CUSTOMER,
        renames={
            "cust_code": "customer_id",
            "company_name": "customer_name",
            "sector": "customer_industry",
            "nation": "customer_country_cd",
            "st": "customer_state_cd",
        },
        trim=True,
    ),
    key="customer_id",
    table="structured/customer_demographics",
    due_hour=22,
    delivers_daily=False,
)

LOAN_SYSTEMS = (TERM_LOANS, FACILITIES)
SOURCES = (*LOAN_SYSTEMS, CUSTOMERS)

# Source systems assign loan IDs independently, so `loan_id` alone is not a unique key.
LOAN_KEY = ("loan_id", "source_system")

# Table that records the deliveries withdrawn (rolled back) from a warehouse.
WITHDRAWN_DELIVERIES = "runs/withdrawn_deliveries"


def drawn_amount() -> Column:
    """Return the drawn amount: a term loan's full amount or a facility's utilized amount."""
    is_revolving = F.col("source_system").isin(
        [s.code for s in LOAN_SYSTEMS if s.revolving]
    )
    return F.when(is_revolving, F.col("utilized_amount")).otherwise(
        F.col("loan_amount")
    )


@dataclass(frozen=True)
class Feeds:
    """Reader for the delivered source data. `table` lazily loads a raw table by name."""

    table: Callable[[str], DataFrame]
    withdrawn: Sequence[Row] = ()

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, target: Warehouse | None = None
    ) -> "Feeds":
        """Open the feeds in `data_dir`, excluding deliveries withdrawn from `target`, if given."""
        feeds = cls(partial(read_table, spark, data_dir))
        return feeds.without_withdrawn(target) if target else feeds

    def without_withdrawn(self, warehouse: Warehouse) -> "Feeds":
        """Exclude withdrawn deliveries. Withdrawals are manual, so few enough to collect."""
        withdrawals = warehouse.table(WITHDRAWN_DELIVERIES).read_if_exists()
        if withdrawals is None:
            return self
        updated = replace(self, withdrawn=withdrawals.collect())
        exclusions = {source.feed: updated.is_withdrawn(source) for source in SOURCES}
        return replace(
            updated,
            table=lambda n: self.table(n).where(~exclusions.get(n, F.lit(False))),
        )

    def is_withdrawn(self, source: Source) -> Column:
        """Return a predicate that matches rows from the source's withdrawn deliveries."""
        return any_of(
            (F.col("batch_date") == delivery.batch_date)
            & (F.col("ingestion_ts") == timestamp_ntz_literal(delivery.ingestion_ts))
            for delivery in self.withdrawn
            if delivery.feed == source.feed
        )

    def withdrawn_days(self, source: Source) -> list[dt.date]:
        """Return the source's withdrawn batch dates, which accept corrections however late."""
        return [
            delivery.batch_date
            for delivery in self.withdrawn
            if delivery.feed == source.feed
        ]

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Feeds":
        """Apply `filter_fn` to each source feed, leaving reference tables unfiltered."""
        feed_names = {source.feed for source in SOURCES}
        table = self.table
        return replace(
            self, table=lambda n: filter_fn(table(n)) if n in feed_names else table(n)
        )

    def where(self, condition: Column) -> "Feeds":
        """Filter each feed by a condition on `batch_date` or `ingestion_ts`."""
        return self.narrowed(lambda feed: feed.where(condition))

    def raw(self, source: Source) -> DataFrame:
        """Return a source's rows as delivered."""
        return self.table(source.feed)

    def rows(self, source: Source) -> DataFrame:
        """Return a source's rows in the canonical schema."""
        return apply_mapping(self.raw(source), source.mapping)

    def current(self, source: Source) -> DataFrame:
        """Return the latest record for each of a source's loans or customers."""
        return latest_per_key(self.rows(source), [source.key])

    def daily(self, source: Source) -> DataFrame:
        """Return the latest record per batch date for each loan or customer."""
        return latest_per_period(self.rows(source), [source.key])

    def newest_file(self, source: Source) -> DataFrame:
        """Return all rows of a source's latest delivery."""
        return filter_to_latest_delivery(self.rows(source))

    def loan_rows(self) -> DataFrame:
        """Return the union of all loan systems' rows."""
        return union_all(self.rows(system) for system in LOAN_SYSTEMS)

    def current_loans(self) -> DataFrame:
        """Return the latest record for each loan across all loan systems."""
        return latest_per_key(self.loan_rows(), LOAN_KEY)
