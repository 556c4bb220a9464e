"""Parsing of the daily feed files and the company change files.

Each file arrives as a table of text lines (date, line number, line). A line is
split on commas (the files have no quoting) and every field is checked against
its exact form. One pass yields both the typed good rows and the rejected lines
with a reason, so good plus rejected lines always equal the input lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.parsing import PARSERS, computed_once, parse_long
from tradelens.schemas import DIRECT_FEED_FIELDS, LEAD_FEED_FIELDS

REASON = "_reason"


@dataclass
class Parsed:
    """Good rows and quarantined lines of one parse.

    `lines` has every line once, with the columns of both: `reason` and `line` are
    NULL for good ones. Storing it keeps both kinds from a single pass.
    """

    good: DataFrame
    bad: DataFrame
    lines: DataFrame


def _split(line: Column) -> Column:
    return F.split(line, ",", -1)


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i + 1))


def _reason(line: Column, parts: Column, values: list[tuple[str, Column]]) -> Column:
    """Why a line is rejected (NULL when it is good), from its parts and their typed values."""
    n = F.size(parts)
    reason = F.when(F.trim(line) == "", F.lit("blank line")).when(
        n != len(values), F.format_string(f"expected {len(values)} fields, found %d", n))
    for i, (name, value) in enumerate(values):
        # Empty text is NULL; other text without a value is malformed.
        reason = reason.when((_field(parts, i) != "") & value.isNull(), F.lit(f"malformed {name}"))
    return reason


def _values(parts: Column, fields: list[tuple[str, str]]) -> list[tuple[str, Column]]:
    return [(name, PARSERS[kind](_field(parts, i))[0]) for i, (name, kind) in enumerate(fields)]


def _checked(lines: DataFrame, keys: list[str], fields: list[tuple[str, str]]) -> DataFrame:
    """Lines with their typed fields and the reason to reject them.

    Each line is split once and each field parsed once (see `computed_once`), however
    often the checks and later filters refer to them.
    """
    split = lines.select(*keys, "line", computed_once(_split(F.col("line")).alias("_parts")))
    typed = split.select("*", computed_once(*[value.alias(name) for name, value in _values(F.col("_parts"), fields)]))
    names = [name for name, _ in fields]
    reason = _reason(F.col("line"), F.col("_parts"), [(name, F.col(name)) for name in names])
    return typed.select(*keys, "line", *names, reason.alias(REASON))


def _parsed(checked: DataFrame, good: list[Column | str], source: Column | str, date_col: str) -> Parsed:
    """Split checked lines into good rows with the columns `good` and rejected lines."""
    rejected = [(F.lit(source) if isinstance(source, str) else source).alias("source"), F.col(date_col).alias("file_date")]
    reason = F.col(REASON).alias("reason")
    return Parsed(
        checked.where(F.col(REASON).isNull()).select(*good),
        checked.where(F.col(REASON).isNotNull()).select(*rejected, "line_no", "line", reason),
        checked.select(*good, *rejected, F.when(F.col(REASON).isNotNull(), F.col("line")).alias("line"), reason))


def is_feed_line(line: Column, fields: list[tuple[str, str]]) -> Column:
    """Does the line have exactly these fields, each well formed?"""
    parts = _split(line)
    return _reason(line, parts, _values(parts, fields)).isNull()


def parse_direct_feed(lines: DataFrame) -> Parsed:
    """Direct-order lines to order rows: no lead, lead id -1.

    quote_value and supplier_id are checked but not kept. NULL order ids stay.
    """
    checked = _checked(lines, ["feed_date", "line_no"], DIRECT_FEED_FIELDS)
    columns = ["feed_date", "line_no", "order_id", "prod_id", "customer_id", "prod_quote_price",
               F.lit(False).alias("is_lead_sale"), F.lit(-1).cast("bigint").alias("crm_lead_id"),
               "company_id", "created_date"]
    return _parsed(checked, columns, "direct_feed_lines", "feed_date")


def parse_lead_feed(lines: DataFrame) -> Parsed:
    """CRM lead lines to typed lead rows; every good line is kept."""
    checked = _checked(lines, ["feed_date", "line_no"], LEAD_FEED_FIELDS)
    return _parsed(checked, ["feed_date", "line_no", *[name for name, _ in LEAD_FEED_FIELDS]], "lead_feed_lines", "feed_date")


def parse_company_changes(lines: DataFrame) -> Parsed:
    """Change-file lines `company_id,company_name` to typed rows.

    A name with a comma gives three or more fields and the line is rejected;
    an empty name is NULL; the name is otherwise kept exactly as written.
    """
    parts = _split(F.col("line"))
    n = F.size(parts)
    id_text = _field(parts, 0)
    company_id, id_ok = parse_long(id_text)
    name = _field(parts, 1)
    reason = (F.when(F.trim(F.col("line")) == "", F.lit("blank line"))
              .when(n != 2, F.format_string("expected 2 fields, found %d", n))
              .when(id_text == "", F.lit("missing company_id"))
              .when(~id_ok, F.lit("malformed company_id")))
    checked = lines.select(
        "change_date", "change_kind", "line_no", "line",
        company_id.alias("company_id"),
        F.when(name != "", name).alias("company_name"),
        reason.alias(REASON))
    source = F.concat(F.lit("company_changes:"), F.col("change_kind"))
    return _parsed(checked, ["change_date", "change_kind", "line_no", "company_id", "company_name"], source, "change_date")
