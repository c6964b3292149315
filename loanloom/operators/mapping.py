"""Declarative mapping of source columns to a canonical schema."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from loanloom.functions.dates import timestamp_ntz_literal
from loanloom.functions.parsing import ISO_DATE, parse_value
from loanloom.functions.text import trim_to_null


@dataclass(frozen=True)
class ColumnMapping:
    """A mapping from source columns to `schema`, which defines the output order and types.

    Each canonical column comes from a constant, a renamed source column or the source column of
    the same name, and otherwise defaults to a typed null. Strings are parsed strictly into other
    types, and are trimmed first if `trim` is set.
    """

    schema: StructType
    renames: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, object] = field(default_factory=dict)
    trim: bool = False
    date_layout: str = ISO_DATE

    def __post_init__(self):
        unknown_columns = {*self.renames.values(), *self.constants} - set(
            self.schema.names
        )
        if unknown_columns:
            raise ValueError(
                f"the mapping fills columns that its schema lacks: {sorted(unknown_columns)}"
            )

    def source_name(self, canonical_name: str) -> str:
        """Return the source column name for a canonical column."""
        source_by_target = {target: source for source, target in self.renames.items()}
        return source_by_target.get(canonical_name, canonical_name)


def apply_mapping(
    df: DataFrame, mapping: ColumnMapping, failures: str | None = None
) -> DataFrame:
    """Apply the mapping, optionally counting each row's parse errors in the `failures` column."""
    source_types = {column.name: column.dataType for column in df.schema}
    missing_columns = set(mapping.renames) - set(source_types)
    if missing_columns:
        raise ValueError(
            f"the source lacks the mapped columns {sorted(missing_columns)}"
        )

    columns, failure_count = [], F.lit(0)
    for target in mapping.schema:
        source = mapping.source_name(target.name)
        if target.name in mapping.constants or source not in source_types:
            value = F.lit(mapping.constants.get(target.name)).cast(target.dataType)
        elif source_types[source] == StringType():
            text = trim_to_null(source) if mapping.trim else F.col(source)
            value = parse_value(text, target.dataType, mapping.date_layout)
            if target.dataType != StringType():
                failure_count += (text.isNotNull() & value.isNull()).cast("int")
        elif source_types[source] == target.dataType:
            value = F.col(source)
        else:
            value = F.col(source).cast(target.dataType)
        columns.append(value.alias(target.name))
    if failures:
        columns.append(failure_count.alias(failures))
    return df.select(columns)


def with_audit_columns(
    df: DataFrame, run_time: dt.datetime, run_date: dt.date | None = None
) -> DataFrame:
    """Set `ingestion_ts` and optionally `batch_date` from run parameters, not the system clock."""
    dated = df if run_date is None else df.withColumn("batch_date", F.lit(run_date))
    return dated.withColumn("ingestion_ts", timestamp_ntz_literal(run_time))
