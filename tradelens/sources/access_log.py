"""Parsing of web server access logs in the combined format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.logs import COMBINED_FIELDS, combined_fields, is_combined_line
from tradelens.sources.feeds import Parsed


def parse_access_log(lines: DataFrame) -> Parsed:
    """Split each good line into its nine fields; reject the rest with a reason.

    Repeated lines are kept. The host is kept as written, IPv4 or not, and
    the user '-' is an ordinary name.
    """
    good_line = is_combined_line(F.col("line"))
    good = lines.where(good_line).select("log_date", "line_no", *combined_fields(F.col("line")))
    reason = F.when(F.trim(F.col("line")) == "", F.lit("blank line")).otherwise(
        F.lit("not a combined-format line"))
    rejected = [F.lit("access_log_lines").alias("source"), F.col("log_date").alias("file_date")]
    bad = lines.where(~good_line).select(*rejected, "line_no", "line", reason.alias("reason"))
    fields = [F.when(good_line, field).alias(name)
              for name, field in zip(COMBINED_FIELDS, combined_fields(F.col("line")), strict=True)]
    return Parsed(good, bad, lines.select(
        "log_date", "line_no", *fields, *rejected, F.when(~good_line, F.col("line")).alias("line"), F.when(~good_line, reason).alias("reason")))
