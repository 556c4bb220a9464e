"""One row per key: the row with the greatest ordering tuple."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, for each key, the row whose `order` tuple is greatest.

    This is an aggregation (`max` over a struct of the ordering columns and
    the row), not a window, so Spark combines partial maxima on the map side
    and a hot key never gathers all its rows in one task. Rows that tie on
    the ordering are told apart by the row's own values, so the result is
    deterministic.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      F.struct(*[F.col(c) for c in columns]).alias("_row"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(f"_best._row.{c}").alias(c) for c in columns])
