"""Companies registered more than once under one name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_companies(companies: DataFrame) -> DataFrame:
    """Each company to merge away (`company_id`) and the one that stays (`surviving_id`).

    Names are equal apart from letter case and the spaces, tabs and line breaks
    at their ends; the smallest id stays. A missing or blank name matches none.
    The smallest id of each name is found by an aggregation, so a name that very
    many companies carry is never gathered in one task.
    """
    name = F.lower(F.btrim("company_name", F.lit(" \t\r\n")))
    named = companies.select("company_id", name.alias("name")).where(F.col("name") != "")
    staying = named.groupBy("name").agg(F.min("company_id").alias("surviving_id"))
    return named.join(staying, "name").where(F.col("company_id") != F.col("surviving_id")).select(
        "company_id", "surviving_id")


def move_rows(rows: DataFrame, duplicates: DataFrame, column: str) -> DataFrame:
    """`rows` with the surviving id in `column`; `merged_id` keeps the replaced id, NULL in rows that did not move."""
    moves = duplicates.select(F.col("company_id").alias("merged_id"), "surviving_id")
    return rows.join(moves, F.col(column) == F.col("merged_id"), "left").select(
        *[F.coalesce("surviving_id", column).alias(c) if c == column else F.col(c) for c in rows.columns], "merged_id")
