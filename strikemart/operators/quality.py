"""Data rules on staged rows, checked per batch.

All row-level rules of all batches are evaluated in one aggregation grouped
by batch_id: every rule is a `count_if` column, so the plan is a single scan
with map-side partial aggregation and a shuffle of one row per batch and
task. Only the uniqueness rule needs a second grouping, on (batch_id,
record_id). A rule fails when it finds any offending row; `unique` and
`accepted_values` ignore nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikemart import model
from strikemart.functions.keys import date_parts_complete, impossible_date


def _rule_alias(rule: str, column: str) -> str:
    return f"{rule}__{column}"


def not_null_violation(c: str) -> Column:
    return F.col(c).isNull()


def accepted_values_violation(c: str, values: list) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(values)


def row_rules() -> list[tuple[str, str, Column]]:
    """(rule, column, violation predicate) for the 39 rules that look at one row at a time."""
    rules = [("not_null", c, not_null_violation(c)) for c in model.NOT_NULL_COLUMNS]
    rules += [
        ("accepted_values", c, accepted_values_violation(c, vals)) for c, vals in model.ACCEPTED_VALUES.items()
    ]
    rules += [("accepted_values", c, accepted_values_violation(c, model.BINARY_VALUES)) for c in model.FLAG_COLUMNS]
    return rules


def batch_rule_counts(staged: DataFrame) -> DataFrame:
    """One row per batch: staged_rows, date counts and the failing rows of each row rule.

    Rule counts are columns named `<rule>__<column>`.
    """
    aggs = [
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(~date_parts_complete(*model.DATE_PARTS)).alias("missing_part_rows"),
        F.count_if(impossible_date(*model.DATE_PARTS)).alias("impossible_date_rows"),
    ]
    aggs += [F.count_if(pred).alias(_rule_alias(r, c)) for r, c, pred in row_rules()]
    return staged.groupBy("batch_id").agg(*aggs)


def repeated_ids(staged: DataFrame, column: str = "record_id") -> DataFrame:
    """(batch_id, value, row_count) for non-null values that occur on more than one row of a batch."""
    return (
        staged.where(F.col(column).isNotNull())
        .groupBy("batch_id", column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def unique_rule_counts(staged: DataFrame, column: str = "record_id") -> DataFrame:
    """(batch_id, failing rows of the uniqueness rule) for batches with repeats."""
    return (
        repeated_ids(staged, column)
        .groupBy("batch_id")
        .agg(F.sum("row_count").alias(_rule_alias("unique", column)))
    )


def batch_rule_summary(staged: DataFrame) -> DataFrame:
    """Per batch: all rule counts (row rules and uniqueness) and the date counts, one wide row."""
    counts = batch_rule_counts(staged)
    uniq = unique_rule_counts(staged)
    u = _rule_alias("unique", "record_id")
    return counts.join(uniq, "batch_id", "left").withColumn(u, F.coalesce(F.col(u), F.lit(0)).cast("long"))


def _rule_columns() -> list[tuple[str, str]]:
    rules = [(r, c) for r, c, _ in row_rules()]
    return rules[:3] + [("unique", "record_id")] + rules[3:]


def rule_rows(summary: DataFrame, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Unpivot a wide rule summary to (batch_id, rule, column_name, failing_rows, passed)."""
    rules = rules or _rule_columns()
    entries = F.array(
        *[
            F.struct(
                F.lit(r).alias("rule"),
                F.lit(c).alias("column_name"),
                F.col(_rule_alias(r, c)).cast("long").alias("failing_rows"),
            )
            for r, c in rules
        ]
    )
    return (
        summary.select("batch_id", F.inline(entries))
        .withColumn("passed", F.col("failing_rows") == 0)
    )


def quality_gate(staged: DataFrame) -> DataFrame:
    """All forty rules for every batch: (batch_id, rule, column_name, failing_rows, passed)."""
    return rule_rows(batch_rule_summary(staged))


def check_not_null(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per batch and required column: the number of staged rows where it is null."""
    columns = columns or model.NOT_NULL_COLUMNS
    counts = staged.groupBy("batch_id").agg(
        *[F.count_if(not_null_violation(c)).alias(_rule_alias("not_null", c)) for c in columns]
    )
    return rule_rows(counts, [("not_null", c) for c in columns]).select("batch_id", "column_name", "failing_rows")


def check_unique(staged: DataFrame, column: str = "record_id") -> DataFrame:
    """Per batch: values of the column that occur on more than one staged row, with their row count."""
    return repeated_ids(staged, column)


def check_accepted_values(staged: DataFrame, accepted: dict[str, list] | None = None) -> DataFrame:
    """Per batch, column and offending value: the rows whose non-null value is outside the column's list.

    Each row carries only its violations into the shuffle: the (column, value)
    pairs are built with a null value when accepted and filtered before the
    explode, and counts are partially aggregated before the exchange.
    """
    accepted = accepted or model.ACCEPTED_VALUES
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(accepted_values_violation(c, vals), F.col(c).cast("string")).alias("value"),
            )
            for c, vals in accepted.items()
        ]
    )
    bad = F.filter(pairs, lambda p: p["value"].isNotNull())
    return (
        staged.select("batch_id", F.explode(bad).alias("v"))
        .groupBy("batch_id", F.col("v.column_name").alias("column_name"), F.col("v.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_binary_flags(staged: DataFrame, flags: list[str] | None = None) -> DataFrame:
    """Per batch and flag column: rows whose value is neither null nor 0 or 1."""
    flags = flags or model.FLAG_COLUMNS
    counts = staged.groupBy("batch_id").agg(
        *[
            F.count_if(accepted_values_violation(c, model.BINARY_VALUES)).alias(_rule_alias("accepted_values", c))
            for c in flags
        ]
    )
    return rule_rows(counts, [("accepted_values", c) for c in flags]).select(
        "batch_id", "column_name", "failing_rows"
    )


def fact_dropped_dates(staged: DataFrame) -> DataFrame:
    """Per batch: staged rows, rows with a missing date part and rows whose parts form no date."""
    return staged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(~date_parts_complete(*model.DATE_PARTS)).alias("missing_part_rows"),
        F.count_if(impossible_date(*model.DATE_PARTS)).alias("impossible_date_rows"),
    )


def batch_verdicts(staged: DataFrame) -> DataFrame:
    """Per batch: `passes_rules` (all forty rules pass) and `loadable` (also no impossible date)."""
    summary = batch_rule_summary(staged)
    all_pass = F.lit(True)
    for r, c in _rule_columns():
        all_pass = all_pass & (F.col(_rule_alias(r, c)) == 0)
    return summary.select(
        "batch_id",
        all_pass.alias("passes_rules"),
        (all_pass & (F.col("impossible_date_rows") == 0)).alias("loadable"),
    )


def passing_batches(staged: DataFrame) -> DataFrame:
    """Batch ids whose staged rows pass all forty rules and hold no impossible date."""
    return batch_verdicts(staged).where("loadable").select("batch_id")


class QualityGateError(RuntimeError):
    """Raised when a batch fails a data rule; nothing downstream is written."""


def enforce_gate(staged_batch: DataFrame, fail_on_impossible_date: bool = True) -> list:
    """Evaluate the rules on staged rows and raise if any fails; returns the collected rule rows.

    Only the rule summary (40 rows per batch) reaches the driver.
    """
    summary = batch_rule_summary(staged_batch).cache()
    try:
        rows = rule_rows(summary).collect()
        failing = [r for r in rows if not r["passed"]]
        impossible = summary.agg(F.sum("impossible_date_rows")).first()[0] or 0
    finally:
        summary.unpersist()
    if failing:
        detail = ", ".join(f"{r['batch_id']} {r['rule']}({r['column_name']})={r['failing_rows']}" for r in failing)
        raise QualityGateError(f"data rules failed: {detail}")
    if fail_on_impossible_date and impossible:
        raise QualityGateError(f"{impossible} staged rows carry an impossible incident date")
    return rows
