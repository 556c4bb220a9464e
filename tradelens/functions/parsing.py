"""Strict parsing of text fields into typed columns.

Feed files carry no quoting and no type information, so each field is checked
against the exact textual form it must have before it is converted. Every
function returns a pair of columns: the typed value, and a flag that is true
when the field is acceptable (empty, or well formed and in range). Only
built-in expressions are used, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.schemas import MONEY

# An integer: optional minus, then digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Money: optional minus, digits, optionally a point and one to four digits.
MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{1,4})?\z"
# An ISO-8601 UTC instant in whole seconds, e.g. 2024-06-30T23:24:01Z.
INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"


def computed_once(*columns: Column) -> Column:
    """Named columns to select whose values later steps read instead of computing them again.

    Spark copies an expression to every place that refers to it, filters included, which
    repeats costly text work many times a row. It never copies what a generator made.
    """
    return F.inline(F.array(F.struct(*columns)))


def _empty(text: Column) -> Column:
    return text == F.lit("")


def parse_long(text: Column) -> tuple[Column, Column]:
    """A 64-bit integer; empty text is NULL, anything else malformed is rejected."""
    value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    return value, _empty(text) | value.isNotNull()


def parse_money(text: Column) -> tuple[Column, Column]:
    """A decimal(15,4) amount written with at most four decimals."""
    value = F.when(text.rlike(MONEY_TEXT), text.try_cast(MONEY))
    return value, _empty(text) | value.isNotNull()


def parse_instant(text: Column) -> tuple[Column, Column]:
    """A real UTC instant written as yyyy-MM-ddTHH:mm:ssZ."""
    value = F.when(text.rlike(INSTANT_TEXT),
                   F.try_to_timestamp(text, F.lit(INSTANT_PATTERN)))
    return value, _empty(text) | value.isNotNull()


def parse_flag(text: Column) -> tuple[Column, Column]:
    """A boolean written as true or false, in any letter case."""
    lowered = F.lower(text)
    value = F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
    return value, _empty(text) | value.isNotNull()


PARSERS = {
    "long": parse_long,
    "money": parse_money,
    "instant": parse_instant,
    "flag": parse_flag,
}
