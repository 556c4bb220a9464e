"""Keyed table changes: append, update, upsert, and the company change files.

Parquet has no MERGE, so each change returns the new version of the table as
a DataFrame; the caller writes it to a new location and never overwrites the
version being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.latest import latest_per_key

COMPANY_COLUMNS = ["company_id", "company_name"]


def insert_staged(target: DataFrame, stage: DataFrame) -> DataFrame:
    """Append every staged row, with no key check (UNION ALL by name)."""
    return target.unionByName(stage.select(*target.columns))


def _winners(stage: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             columns: Sequence[str]) -> DataFrame:
    return latest_per_key(stage, keys, order, columns)


def update_staged(target: DataFrame, stage: DataFrame, keys: Sequence[str],
                  order: Sequence[Column | str]) -> DataFrame:
    """Replace the non-key columns of target rows whose key is staged.

    For a key staged more than once the row with the greatest `order` wins.
    A staged NULL replaces the old value; staged keys the target lacks add
    nothing. The match is marked explicitly rather than inferred from NULLs.
    """
    keys = list(keys)
    values = [c for c in target.columns if c not in keys]
    winners = _winners(stage, keys, order, keys + values).select(
        *keys, *[F.col(c).alias(f"_new_{c}") for c in values], F.lit(True).alias("_staged"))
    joined = target.join(winners, keys, "left")
    return joined.select(*keys, *[
        F.when(F.col("_staged"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        for c in values]).select(*target.columns)


def upsert_staged(target: DataFrame, stage: DataFrame, keys: Sequence[str],
                  order: Sequence[Column | str]) -> DataFrame:
    """Update the staged keys present in the target and insert the others."""
    keys = list(keys)
    winners = _winners(stage, keys, order, target.columns)
    return target.join(winners.select(*keys), keys, "left_anti").unionByName(winners)


def _change_position(changes: DataFrame) -> Column:
    """Apply order of change lines: date, insert file before update file, line."""
    kind_rank = F.when(F.col("change_kind") == "insert", 0).otherwise(1)
    return F.struct(F.col("change_date").alias("d"), kind_rank.alias("k"),
                    F.col("line_no").alias("n"))


def stage_order(changes: DataFrame) -> list[Column]:
    """Ordering columns under which the last applied change line is greatest."""
    return [F.col("change_date"),
            F.when(F.col("change_kind") == "insert", 0).otherwise(1),
            F.col("line_no")]


def _effective_changes(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Change lines that set a name, with their position in the order of applying.

    An insert line sets the name, adding the id if new. An update line sets
    the name only if the id exists at that moment (in `companies` or from an
    earlier insert line). Since ids are never removed, "exists at that moment"
    reduces to a comparison with the id's first insert, so no line-by-line
    replay is needed.
    """
    lines = changes.select("company_id", "company_name", "change_kind",
                           _change_position(changes).alias("_pos"))
    first_insert = (lines.where(F.col("change_kind") == "insert")
                    .groupBy("company_id").agg(F.min("_pos").alias("_first_insert")))
    known = companies.select("company_id").distinct().withColumn("_known", F.lit(True))
    flagged = lines.join(first_insert, "company_id", "left").join(known, "company_id", "left")
    return flagged.where(
        (F.col("change_kind") == "insert") | F.col("_known").isNotNull()
        | (F.col("_first_insert") < F.col("_pos")))


def apply_company_changes(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Companies after applying change files in order, one row per company id.

    The last line that sets a company's name wins.
    """
    winners = latest_per_key(_effective_changes(companies, changes), ["company_id"], ["_pos"], COMPANY_COLUMNS)
    untouched = companies.join(winners.select("company_id"), "company_id", "left_anti")
    return untouched.select(*COMPANY_COLUMNS).unionByName(winners)


def company_name_history(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per company and unbroken period with one name, from valid_from until valid_to.

    A name from `companies` has no valid_from and one that still holds no
    valid_to. Of one date only the last name counts. A company has at most one
    row per change date here, so its window stays small.
    """
    daily = latest_per_key(
        _effective_changes(companies, changes).withColumn("valid_from", F.col("_pos.d")),
        ["company_id", "valid_from"], ["_pos"], [*COMPANY_COLUMNS, "valid_from"])
    names = companies.select(*COMPANY_COLUMNS, F.lit(None).cast("date").alias("valid_from")).unionByName(daily)
    dates = Window.partitionBy("company_id").orderBy(F.asc_nulls_first("valid_from"))
    started = names.select("*", F.row_number().over(dates).alias("_n"),
                           F.lag("company_name").over(dates).alias("_before")).where(
        (F.col("_n") == 1) | ~F.col("company_name").eqNullSafe(F.col("_before")))
    return started.select(*COMPANY_COLUMNS, "valid_from", F.lead("valid_from").over(dates).alias("valid_to"))


def companies_as_of(companies: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """Companies after the change files delivered on or before `as_of`."""
    return apply_company_changes(
        companies, changes.where(F.col("change_date") <= F.lit(as_of).cast("date")))
