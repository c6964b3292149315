"""Data quality rule types that can be declared on a table. Nulls fail only `NotNull`."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.text import is_full_match

PASS = "pass"
WARN = "warn"
ERROR = "error"


@dataclass(frozen=True)
class Rule:
    """A test on a column. Failures block a gate at severity `error` and are reported at `warn`."""

    test: ClassVar[str]
    column: str
    severity: str = field(default=ERROR, kw_only=True)

    def __post_init__(self):
        if self.severity not in (WARN, ERROR):
            raise ValueError(f"severity must be {WARN} or {ERROR}, not {self.severity}")


@dataclass(frozen=True)
class RowRule(Rule, ABC):
    """A rule that is evaluated on each row independently."""

    problem: ClassVar[str] = "invalid"

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a condition that is true for failing rows and false or null otherwise."""


@dataclass(frozen=True)
class NotNull(RowRule):
    """Checks that the column is not null. Counts failing rows."""

    test = "not_null"
    problem = "missing"

    def is_broken(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class Expression(RowRule):
    """Checks that a Spark SQL condition is true or null. Counts failing rows."""

    test = "expression"
    condition: str

    def is_broken(self) -> Column:
        return ~F.expr(self.condition)


@dataclass(frozen=True)
class Format(RowRule):
    """Checks that the entire value matches a regular expression. Counts failing rows."""

    test = "expression"
    pattern: str

    def is_broken(self) -> Column:
        return ~is_full_match(self.column, self.pattern)


@dataclass(frozen=True)
class AcceptedValues(RowRule):
    """Checks that the value is one of `values`. Counts distinct invalid values."""

    test = "accepted_values"
    values: tuple

    def is_broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class KeyRule(Rule):
    """A rule on a key, given as one column name or a comma-separated list of them.

    Applies only to rows that have no null key columns and satisfy the Spark SQL condition `where`.
    """

    where: str = field(default="true", kw_only=True)

    @property
    def key(self) -> list[str]:
        """The key column names."""
        return self.column.split(",")


@dataclass(frozen=True)
class Unique(KeyRule):
    """Checks that the key is unique. Counts distinct duplicated keys."""

    test = "unique"


@dataclass(frozen=True)
class Relationship(KeyRule):
    """Checks that the foreign key exists in the table `parent`. Counts orphaned rows."""

    test = "relationships"
    parent: str
    parent_column: str | None = None

    @property
    def parent_key(self) -> list[str]:
        """The parent's key column names, which default to the child's."""
        return (self.parent_column or self.column).split(",")


# Maps each table name to its rules.
Suite = Mapping[str, Sequence[Rule]]


def blocking_row_rules(rules: Iterable[Rule]) -> list[RowRule]:
    """Return the row-level rules with severity `error`."""
    return [
        rule for rule in rules if isinstance(rule, RowRule) and rule.severity == ERROR
    ]
