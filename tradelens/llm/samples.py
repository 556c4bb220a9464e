"""Bounded samples for fitting models, and cutting lineage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.session import checkpoint_dir, new_workspace


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of the steps run here as each one ends.

    Their results are kept elsewhere, so that the many steps of a loop don't fill the executors' disks.
    """
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)


def checkpointed(frame: DataFrame) -> DataFrame:
    """Compute `frame` now and keep it in the session's shared checkpoint folder."""
    checkpoint_dir(frame.sparkSession)
    with _dropping_shuffles(frame.sparkSession):
        # The setting counts for frames made under it.
        return frame.select("*").checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Like `checkpointed`, for loops: what is read back has no conditions known from earlier steps.

    Spark carries those through checkpoints and combines them, which takes longer with every turn.
    """
    path = f"{new_workspace(frame.sparkSession, 'steps')}/rows"
    with _dropping_shuffles(frame.sparkSession):
        frame.select("*").write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def bounded_sample(documents: DataFrame, key: str, rows: int, salt: int = 0) -> DataFrame:
    """About `rows` rows, chosen by a hash of `key`: all of a small table, the same ones each time.

    Counts the table first. Used for fitting models only, never for their results.
    """
    total = documents.count()
    if total <= rows:
        return documents
    return documents.where(F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(1 << 30)) < int((1 << 30) * rows / total))


def crc_of(key: str) -> Column:
    """CRC-32 of the key's decimal text, for splits into folds that other systems can repeat."""
    return F.crc32(F.col(key).cast("string").cast("binary"))
