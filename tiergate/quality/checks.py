"""Data quality check types and the thresholds that map a failure count to a status.

Each check defines a probe, which builds the DataFrame to inspect, and an aggregate that counts its
failures. Checks with equal probes run in a single Spark query: all row-level checks on a table
share a scan, and the orphan count and orphan rate of a foreign key share a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from string import Formatter
from typing import Any, ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.entities import ENTITIES
from tiergate.quality.conservation import (
    check_revenue_conservation,
    check_row_conservation,
)

Tables = Mapping[str, DataFrame]


class Probe(Protocol):
    """A hashable definition of the DataFrame that checks aggregate over."""

    def frame(self, tables: Tables) -> DataFrame: ...


@dataclass(frozen=True)
class Rows:
    """Probe that returns the table unchanged."""

    table: str

    def frame(self, tables: Tables) -> DataFrame:
        return tables[self.table]


@dataclass(frozen=True)
class ValueCounts:
    """Probe that returns the `row_count` for each distinct `value` of a column."""

    table: str
    column: str

    def frame(self, tables: Tables) -> DataFrame:
        value = F.col(self.column).alias("value")
        return tables[self.table].groupBy(value).agg(F.count("*").alias("row_count"))


@dataclass(frozen=True)
class ParentMatches:
    """Probe that returns the child's `row_count` and `orphan_rows` per foreign or parent key `value`."""

    table: str
    column: str
    parent: str
    parent_column: str

    def frame(self, tables: Tables) -> DataFrame:
        child_keys = tables[self.table].select(self.column, F.lit(True))
        parent_keys = tables[self.parent].select(self.parent_column, F.lit(False))
        return count_parent_matches(
            child_keys.union(parent_keys).toDF("value", "is_child")
        )


@dataclass(frozen=True, kw_only=True)
class Check:
    """Base class for checks. Subclasses set `kind` and define what counts as a failure.

    A check fails with more than `fail_above` failures and warns with more than `warn_above`. With
    severity "warn" it never fails: use this to log known data issues without stopping the run.
    """

    kind: ClassVar[str]

    table: str
    column: str = ""
    stage: str = ""
    severity: str = "error"
    warn_above: int = 0
    fail_above: int = 0

    def __post_init__(self) -> None:
        if self.severity not in ("error", "warn"):
            raise ValueError(
                f"{self.name}: severity must be 'error' or 'warn', not {self.severity!r}"
            )

    @property
    def name(self) -> str:
        """The check's name in the audit log."""
        return "_".join(part for part in (self.kind, self.table, self.column) if part)

    def probe(self) -> Probe:
        """Return the probe that builds this check's input DataFrame."""
        return Rows(self.table)

    def offends(self) -> Column:
        """Return a predicate matching the probe rows that violate the check."""
        raise NotImplementedError

    def failures(self) -> Column:
        """Return an aggregate expression that counts failures in the probe."""
        return F.count_if(self.offends())

    def message(self) -> Column:
        """Return an aggregate expression that builds the audit log message from the probe."""
        return F.format_string("offending rows: %d", self.failures())

    def evidence(self, tables: Tables) -> DataFrame:
        """Return the rows, values or totals that violate the check, for debugging."""
        return self.probe().frame(tables).where(self.offends())

    def status(self, failure_count: int) -> str:
        """Map a failure count to a pass, warn or fail status."""
        if self.severity == "error" and failure_count > self.fail_above:
            return "fail"
        return "warn" if failure_count > self.warn_above else "pass"


@dataclass(frozen=True, kw_only=True)
class NotNull(Check):
    """Counts the rows where the column is null."""

    kind = "not_null"

    def offends(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True, kw_only=True)
class AcceptedValues(Check):
    """Counts the rows whose value is not in `values`. Strings must match exactly, and nulls pass."""

    kind = "accepted_values"
    values: tuple

    def offends(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True, kw_only=True)
class AcceptedRange(Check):
    """Counts the rows whose value is outside the inclusive range. Nulls pass."""

    kind = "accepted_range"
    min_value: Any = None
    max_value: Any = None

    def offends(self) -> Column:
        value = F.col(self.column)
        return (value < F.lit(self.min_value)) | (value > F.lit(self.max_value))


@dataclass(frozen=True, kw_only=True)
class RowCountBetween(Check):
    """Reports one failure if the table's row count is outside the inclusive range."""

    kind = "row_count_between"
    min_rows: int
    max_rows: int

    def failures(self) -> Column:
        return (~F.count("*").between(self.min_rows, self.max_rows)).cast("int")

    def message(self) -> Column:
        return F.format_string(
            f"%d rows, expected {self.min_rows} to {self.max_rows}", F.count("*")
        )

    def evidence(self, tables: Tables) -> DataFrame:
        count_df = tables[self.table].agg(F.count("*").alias("row_count"))
        return count_df.where(~F.col("row_count").between(self.min_rows, self.max_rows))


@dataclass(frozen=True, kw_only=True)
class Unique(Check):
    """Counts the non-null values that occur more than once."""

    kind = "unique"

    def probe(self) -> Probe:
        return ValueCounts(self.table, self.column)

    def offends(self) -> Column:
        return F.col("value").isNotNull() & (F.col("row_count") > 1)

    def message(self) -> Column:
        return F.format_string("repeated values: %d", self.failures())


@dataclass(frozen=True, kw_only=True)
class Relationships(Check):
    """Counts the rows whose non-null value is missing from `parent_column`, which defaults to `column`."""

    kind = "relationships"
    parent: str
    parent_column: str = ""

    def probe(self) -> Probe:
        return ParentMatches(
            self.table, self.column, self.parent, self.parent_column or self.column
        )

    def offends(self) -> Column:
        return F.col("orphan_rows") > 0

    def failures(self) -> Column:
        return F.sum("orphan_rows")


@dataclass(frozen=True, kw_only=True)
class OrphanProportion(Relationships):
    """Reports one failure if orphans exceed a percentage of all rows, so the limit scales with the table."""

    kind = "ref_orphan_proportion"
    max_orphan_pct: float = 1.5

    def failures(self) -> Column:
        threshold = F.lit(Decimal(str(self.max_orphan_pct)))
        return exceeds_percentage(
            F.sum("orphan_rows"), F.sum("row_count"), threshold
        ).cast("int")

    def message(self) -> Column:
        template = f"%d of %d rows are orphans, limit {self.max_orphan_pct}%%"
        return F.format_string(template, F.sum("orphan_rows"), F.sum("row_count"))


@dataclass(frozen=True, kw_only=True)
class StandaloneCheck(Check):
    """A check that acts as its own probe because its query cannot be shared."""

    def probe(self) -> Probe:
        return self

    def frame(self, tables: Tables) -> DataFrame:
        raise NotImplementedError


@dataclass(frozen=True, kw_only=True)
class RevenueConserved(StandaloneCheck):
    """Reports one failure if the column total is not within `tolerance` of the raw transactions' USD total."""

    kind = "revenue_conserved"
    transactions: str = "transactions_raw"
    rates: str = "fx_rates"
    tolerance: float = 0.01

    def frame(self, tables: Tables) -> DataFrame:
        revenue = tables[self.table].select(F.col(self.column).alias("gross_revenue"))
        tolerance = Decimal(str(self.tolerance))
        return check_revenue_conservation(
            tables[self.transactions], tables[self.rates], revenue, tolerance
        )

    def offends(self) -> Column:
        return F.col("failed")

    def message(self) -> Column:
        return F.format_string(
            "raw total %s, mart total %s", F.max("bronze_total"), F.max("gold_total")
        )


@dataclass(frozen=True, kw_only=True)
class RowsConserved(StandaloneCheck):
    """Reports one failure if the row count differs from the distinct id count of the entity's raw table."""

    kind = "rows_conserved"
    entity: str

    def frame(self, tables: Tables) -> DataFrame:
        entity = ENTITIES[self.entity]
        return check_row_conservation(
            {entity: tables[entity.raw_table]}, {entity: tables[self.table]}
        )

    def offends(self) -> Column:
        return ~F.col("conserved")

    def message(self) -> Column:
        return F.format_string(
            "%d raw ids, %d cleaned rows", F.max("distinct_ids"), F.max("clean_rows")
        )


@dataclass(frozen=True, kw_only=True)
class SqlCheck(StandaloneCheck):
    """A custom SQL check that counts each row returned by the query as a failure.

    In `sql`, `{table}` and `{column}` refer to the check's table and column, `{name}` to any other
    table, and `:name` to a parameter. Spark binds all of them, so values are never interpolated.
    """

    label: str
    sql: str
    parameters: tuple[tuple[str, Any], ...] = ()

    @property
    def kind(self) -> str:
        return self.label

    def frame(self, tables: Tables) -> DataFrame:
        reserved = {"table": tables[self.table], "column": F.col(self.column or "*")}
        placeholders = {name for _, name, _, _ in Formatter().parse(self.sql) if name}
        bindings = {
            name: reserved[name] if name in reserved else tables[name]
            for name in placeholders
        }
        sql_args = {
            name: list(v) if isinstance(v, tuple) else v for name, v in self.parameters
        }
        return tables[self.table].sparkSession.sql(self.sql, args=sql_args, **bindings)

    def offends(self) -> Column:
        return F.lit(True)


BUILT_IN_KINDS: dict[str, type[Check]] = {
    check.kind: check
    for check in (
        NotNull,
        AcceptedValues,
        AcceptedRange,
        RowCountBetween,
        Unique,
        Relationships,
        OrphanProportion,
        RevenueConserved,
        RowsConserved,
    )
}


def count_parent_matches(
    df: DataFrame, *group_cols: str, weight: str | None = None
) -> DataFrame:
    """Compute `row_count` and `orphan_rows` per `value` from a union of parent and `is_child` rows.

    Uses one aggregation instead of a join, so hot keys are partially aggregated before the shuffle
    and duplicate parent keys cause no fan-out. If given, the `weight` column holds each child row's count.
    """
    row_count = (
        F.sum(F.when(F.col("is_child"), F.col(weight)).otherwise(0))
        if weight
        else F.count_if("is_child")
    )
    is_orphan = F.col("value").isNotNull() & F.bool_and("is_child")
    return df.groupBy(*group_cols, "value").agg(
        row_count.alias("row_count"),
        F.when(is_orphan, row_count).otherwise(0).alias("orphan_rows"),
    )


def exceeds_percentage(count: Column, total: Column, percentage: Column) -> Column:
    """Return whether `count` exceeds `percentage` percent of `total`, without dividing or rounding."""
    return count * 100 > total * percentage
