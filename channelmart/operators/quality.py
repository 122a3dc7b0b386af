"""Data quality checks for any table and column.

Each ``check_*`` function returns the violations, so an empty result means the check passed. Nulls
fail only ``check_not_null``. ``quality_report`` runs a list of checks and counts their failures.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.defaults import CHANNEL_TYPES, IMAGE_CATEGORIES
from channelmart.functions.times import timestamp_literal
from channelmart.operators.skew import join_lookup
from channelmart.operators.unions import union_all

Tables = Mapping[str, DataFrame]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null."""
    return df.filter(F.col(column).isNull())


def check_no_future(
    df: DataFrame, as_of: datetime, column: str = "message_date"
) -> DataFrame:
    """Return the rows dated after ``as_of``."""
    return df.filter(F.col(column) > timestamp_literal(as_of))


def check_non_negative(df: DataFrame, column: str = "views") -> DataFrame:
    """Return the rows where the column is negative."""
    return df.filter(F.col(column) < 0)


def check_unique(df: DataFrame, column: str, *, counted: bool = False) -> DataFrame:
    """Return duplicate values with their ``occurrences``.

    With ``counted``, the input must already have ``occurrences``, and null values pass through.
    """
    if not counted:
        df = _count_by_grouping_sets(df.filter(F.isnotnull(column)), [[column]])
    return df.filter(F.isnull(column) | (F.col("occurrences") > 1))


def check_accepted_values(
    df: DataFrame,
    column: str,
    accepted: Sequence[object] | DataFrame,
    *extra_aggs: Column,
    counted: bool = False,
) -> DataFrame:
    """Return the values not in ``accepted``, with ``occurrences`` and any extra aggregates.

    ``accepted`` is a list or a single-column DataFrame. With ``counted``, the input must already
    be aggregated, and null values pass through.
    """
    if not counted:
        df = _count_by_grouping_sets(
            df.filter(F.isnotnull(column)), [[column]], *extra_aggs
        )
    if isinstance(accepted, DataFrame):
        return df.join(accepted.toDF(column).distinct(), column, "anti")
    return df.filter(F.isnull(column) | ~F.col(column).isin(*accepted))


def check_relationships(
    child: DataFrame,
    keys: Sequence[str],
    parent: DataFrame,
    parent_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the child rows whose foreign key has no nulls and is missing from the parent.

    Only distinct keys are compared. Orphan keys are usually few, so the child is not shuffled.
    """
    valid_keys = parent.select(*(parent_keys or keys)).toDF(*keys).distinct()
    orphan_keys = (
        child.select(*keys).dropna().distinct().join(valid_keys, list(keys), "anti")
    )
    return join_lookup(child, orphan_keys, keys, "semi").select(*child.columns)


def rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per input row and violated rule, tagged with ``rule_name``, in one scan.

    A rule is violated when its condition is true.
    """
    violated = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in rules.items()))
    )
    invalid_rows = df.filter(reduce(or_, rules.values()))
    return invalid_rows.withColumn("rule_name", F.explode(violated))


def _count_by_grouping_sets(
    df: DataFrame, sets: Sequence[Sequence[str]], *extra_aggs: Column
) -> DataFrame:
    """Count rows by each grouping set in one scan. Columns outside a set are null."""
    columns = [column for grouping_set in sets for column in grouping_set]
    grouped = df.groupingSets(sets, *columns) if len(sets) > 1 else df.groupBy(*columns)
    return grouped.agg(F.count("*").alias("occurrences"), *extra_aggs)


@dataclass(frozen=True)
class RowCheck:
    """A row-level check whose ``fails`` predicate is true for invalid values."""

    table: str
    column: str
    name: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class ValueCheck:
    """A check on a column's distinct values.

    Each invalid value counts as one failure, or as one per occurrence if ``per_row`` is set.
    ``violations`` takes the value counts and their column name, and filters out the valid values.
    """

    table: str
    column: str
    name: str
    violations: Callable[[DataFrame, str, Tables], DataFrame]
    per_row: bool = False


@dataclass(frozen=True)
class TableCheck:
    """A custom check that runs its own scans. ``failures`` returns one row with one count."""

    table: str
    column: str
    name: str
    failures: Callable[[Tables], DataFrame]


Check = RowCheck | ValueCheck | TableCheck


def not_null(table: str, *columns: str) -> list[Check]:
    return [RowCheck(table, column, "not_null", F.isnull) for column in columns]


def no_future(table: str, column: str, as_of: datetime) -> Check:
    return RowCheck(
        table, column, "no_future", lambda value: value > timestamp_literal(as_of)
    )


def non_negative(table: str, column: str) -> Check:
    return RowCheck(table, column, "non_negative", lambda value: value < 0)


def unique(table: str, column: str) -> Check:
    """Build a check that counts the values that have duplicates."""

    def find_violations(counts: DataFrame, value_col: str, tables: Tables) -> DataFrame:
        return check_unique(counts, value_col, counted=True)

    return ValueCheck(table, column, "unique", find_violations)


def accepted_values(table: str, column: str, accepted: Sequence[object]) -> Check:
    """Build a check that counts the distinct values not in ``accepted``."""

    def find_violations(counts: DataFrame, value_col: str, tables: Tables) -> DataFrame:
        return check_accepted_values(counts, value_col, accepted, counted=True)

    return ValueCheck(table, column, "accepted_values", find_violations)


def relationship(
    table: str, column: str, parent: str, parent_column: str | None = None
) -> Check:
    """Build a referential integrity check that counts orphan rows.

    Rows are aggregated by key first to avoid shuffling the fact table.
    """

    def find_violations(counts: DataFrame, value_col: str, tables: Tables) -> DataFrame:
        parent_keys = tables[parent].select(parent_column or column)
        return check_accepted_values(counts, value_col, parent_keys, counted=True)

    return ValueCheck(table, column, "relationships", find_violations, per_row=True)


def warehouse_checks(as_of: datetime) -> list[Check]:
    """Return the checks for staging and the marts. Add new checks to this list."""
    detections = "fct_image_detections"
    return [
        *not_null("stg_messages", "message_id", "channel_name", "message_date"),
        no_future("stg_messages", "message_date", as_of),
        non_negative("stg_messages", "views"),
        *not_null("dim_channels", "channel_key", "channel_name", "channel_type"),
        unique("dim_channels", "channel_key"),
        unique("dim_channels", "channel_name"),
        accepted_values("dim_channels", "channel_type", CHANNEL_TYPES),
        *not_null("dim_dates", "date_key", "full_date"),
        unique("dim_dates", "date_key"),
        unique("dim_dates", "full_date"),
        *not_null(
            "fct_messages", "message_id", "channel_key", "date_key", "message_date"
        ),
        relationship("fct_messages", "channel_key", "dim_channels"),
        relationship("fct_messages", "date_key", "dim_dates"),
        *not_null(
            detections,
            "message_id",
            "detected_class",
            "confidence_score",
            "image_category",
        ),
        accepted_values(detections, "image_category", IMAGE_CATEGORIES),
    ]


def quality_report(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` and ``passed`` flag, as a single query plan.

    All row checks and value checks on a table share one scan.
    """

    def to_struct(check: Check, failures: Column) -> Column:
        return F.struct(
            F.lit(check.table).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures"),
        )

    results, checks_by_table = [], defaultdict(list)
    for check in checks:
        if isinstance(check, TableCheck):
            counts = check.failures(tables).toDF("failures")
            results.append(counts.select(F.array(to_struct(check, F.col("failures")))))
        else:
            checks_by_table[check.table].append(check)
    for table, group in checks_by_table.items():
        counts = _count_failures(tables, table, group)
        results.append(
            counts.select(F.array(*map(to_struct, group, map(F.col, counts.columns))))
        )
    report = union_all(result.toDF("outcomes") for result in results)
    return report.select(F.inline("outcomes")).withColumn(
        "passed", F.col("failures") == 0
    )


def _count_failures(tables: Tables, table: str, checks: Sequence[Check]) -> DataFrame:
    """Return one row with a failure count column for each row check or value check on a table.

    Each value check gets its own grouping set and column, so its filter cannot drop another
    check's values. Row checks are counted in the empty grouping set, which covers the whole table.
    """
    aliased = {f"check_{index}": check for index, check in enumerate(checks)}
    row_checks = {
        name: check for name, check in aliased.items() if isinstance(check, RowCheck)
    }
    value_checks = {
        name: check for name, check in aliased.items() if name not in row_checks
    }
    df = tables[table].select(
        *(
            check.fails(F.col(check.column)).alias(name)
            for name, check in row_checks.items()
        ),
        *(F.col(check.column).alias(name) for name, check in value_checks.items()),
    )
    sets = [[], *([name] for name in value_checks)]
    counts = _count_by_grouping_sets(
        df, sets, *(F.count_if(name).alias(name) for name in row_checks)
    )

    # The max is the grand total, since no group has more failing rows than the whole table.
    failures = {name: F.max(name) for name in row_checks}
    for name, check in value_checks.items():
        counts = check.violations(counts, name, tables)
        weight = F.col("occurrences") if check.per_row else F.lit(1)
        failures[name] = F.sum(F.when(F.isnotnull(name), weight))
    return counts.agg(*(failures[name].alias(name) for name in aliased))
