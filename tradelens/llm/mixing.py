"""Mixing sources of text to target weights with a low-discrepancy schedule.

Each source's documents are shuffled by a hash and laid end to end, again and
again, as an endless stream of words. The mix is a series of slots. Slot t has
the point frac(t x golden ratio); the sources' cumulative shares of the unit
interval say whose slot it is, so every stretch of the mix holds the sources in
about their shares. A source's slots take equal blocks of its stream in turn.
Everything here is DataFrame operations on sizes and positions; texts don't move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.samples import checkpointed

GOLDEN = (5 ** 0.5 - 1) / 2
BLOCK_WORDS = 4096
# The unit interval is cut into so many cells to find a point's source by equality.
CELLS = 4096
# Running sums are taken over parts of about so many rows, and over the parts' totals.
PART_ROWS = 20_000


def word_count(text: str) -> Column:
    """Number of words: runs of characters other than the six ASCII white spaces. Null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float = 1.5,
                   most: float = 2.0, least: float = 0.0) -> DataFrame:
    """How many words the mix takes of each source: `source`, `source_size`, `target`, `source_no`.

    Sources in order of code point, null last, get the `weights` in turn. They
    share `share` times all words by weight, on top of `least` times their own
    size; none gets more than `most` times its size, and what is over is shared
    among the others by weight. `sizes` has a row for each document: `source`, `size`.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = totals.withColumn("source_no", F.row_number().over(in_order)).withColumn(
        "_weight", F.element_at(cycle, (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")))
    room = F.col("source_size") * F.lit(float(most - least))
    by_level = Window.orderBy(F.col("_room") / F.col("_weight"), "source_no")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # If the sources up to some point are full, the others' level follows. No such
    # level is above the true one, and one of them is equal to it.
    levels = (
        ranked.withColumn("_room", room)
        .withColumn("_left", F.lit(float(share - least)) * F.sum("source_size").over(everything)
                    - F.coalesce(F.sum("_room").over(before), F.lit(0.0)))
        .withColumn("_level", F.max(F.col("_left") / F.sum("_weight").over(onwards)).over(everything))
    )
    target = F.col("source_size") * F.lit(float(least)) + F.least("_room", F.col("_level") * F.col("_weight"))
    return levels.select("source", "source_size", target.alias("target"), "source_no")


def _running(frame: DataFrame, group: str, part: str, order: Sequence[str | Column], value: Column, to: str) -> DataFrame:
    """Add the sum of `value` over the group's rows before each row, by part and then `order`.

    No task sees more than one part of a group at once, however large the group.
    """
    totals = frame.groupBy(group, part).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (frame.withColumn(to, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(offsets, [group, part]).withColumn(to, F.col(to) + F.col("_offset")).drop("_offset"))


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: `slot`, `source_no` and `turn`, the slot's rank among those of its source.

    A source with a target that no point falls to gets one slot at the end.
    """
    spark = targets.sparkSession
    wanted = targets.agg(F.sum(F.round("target"))).first()[0] or 0
    slots = int(-(-wanted // block_words))
    upto = Window.orderBy("source_no")
    shares = (
        targets.where(F.round("target") > 0)
        .withColumn("_high", F.sum("target").over(upto) / F.sum("target").over(Window.partitionBy()))
        .withColumn("_low", F.coalesce(F.lag("_high").over(upto), F.lit(0.0)))
    )
    cells = shares.select("source_no", "_low", "_high", F.explode(F.sequence(
        F.floor(F.col("_low") * CELLS), F.least(F.floor(F.col("_high") * CELLS), F.lit(CELLS - 1)))).alias("_cell"))
    points = spark.range(slots).select(F.col("id").alias("slot"), F.pmod((F.col("id") + 0.5) * GOLDEN, F.lit(1.0)).alias("_point"))
    drawn = (
        points.withColumn("_cell", F.floor(F.col("_point") * CELLS)).join(cells, "_cell")
        .where("_point >= _low and _point < _high").select("slot", "source_no")
    )
    missed = shares.join(drawn.select("source_no").distinct(), "source_no", "left_anti").select(
        (F.col("source_no") + slots).alias("slot"), "source_no")
    both = drawn.unionByName(missed).withColumn("_part", F.floor(F.col("slot") / PART_ROWS))
    return _running(both, "source_no", "_part", ["slot"], F.lit(1), "turn").drop("_part")


def mix_sources(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS,
                key: str = "doc_id", seed: int = 0) -> DataFrame:
    """What the mix takes: one row for each document and slot that takes words of it.

    `sizes` has `key`, `source` and `size`; both tables should be cheap to read
    twice. Returns these and the source's `source_size` and `target`, with `slot`,
    `first_word` (from 0) and `words`; a document that isn't taken has one row
    with null `slot` and 0 `words`. `row_no` tells rows with equal keys apart.
    The same input gives the same mix. The words taken of a source add up to its
    target, rounded, and those of a document to as many times its size as the
    target has of the source's, rounded up.
    """
    parts = max(1, sizes.count() // PART_ROWS)
    mark = F.xxhash64(key, F.lit(seed))
    placed = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    placed = placed.withColumn("_mark", mark).withColumn("_part", F.pmod("_mark", F.lit(parts)))
    placed = _running(placed, "source_no", "_part", ["_mark", key, "size"], F.col("size"), "row_no")

    slots = checkpointed(slot_schedule(targets, block_words))
    turns = slots.groupBy("source_no").agg(F.count("*").alias("_turns"))
    # The first `_longer` blocks have one word more than the others.
    placed = (
        placed.join(turns, "source_no", "left")
        .withColumn("_total", F.round("target").cast("long"))
        .withColumn("_block", F.expr("_total div greatest(_turns, 1)"))
        .withColumn("_longer", F.expr("_total - _block * _turns"))
    )
    passes = F.expr("if(size > 0 and _total > row_no, sequence(0, (_total - 1 - row_no) div source_size), array())")
    taken = (
        placed.withColumn("_pass", F.explode_outer(passes))
        .withColumn("_from", F.expr("row_no + _pass * source_size"))
        .withColumn("_to", F.expr("least(_from + size, _total)"))
    )

    def turn_of(word: str) -> str:
        long_words = "_longer * (_block + 1)"
        return (f"if({word} < {long_words}, {word} div (_block + 1), "
                f"_longer + ({word} - {long_words}) div greatest(_block, 1))")

    taken = taken.withColumn("turn", F.explode_outer(F.expr(f"sequence({turn_of('_from')}, {turn_of('(_to - 1)')})")))
    begins = "greatest(_from, turn * _block + least(turn, _longer))"
    ends = "least(_to, (turn + 1) * _block + least(turn + 1, _longer))"
    return taken.join(slots, ["source_no", "turn"], "left").select(
        key, "source", "size", "source_size", "target", "row_no", "slot",
        F.expr(f"{begins} - _from").alias("first_word"),
        F.coalesce(F.expr(f"{ends} - {begins}"), F.lit(0)).alias("words"))


def words_taken(mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The words that a mix takes of each document, in all slots: `taken`."""
    return mix.groupBy(key, "source", "size", "source_size", "target", "row_no").agg(F.sum("words").alias("taken")).drop("row_no")


def mix_documents(documents: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0,
                  least: float = 1.0, text_column: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents of a mix, each as often as the mix begins it.

    With `least` at 1 every document with words comes once at least, and those
    of heavy sources again. Documents without words add nothing and go. Rows
    with the same key are repeated alike.
    """
    sizes = checkpointed(documents.select(key, "source", word_count(text_column).alias("size")))
    targets = checkpointed(source_targets(sizes, weights, share, most, least))
    begun = mix_sources(sizes, targets, key=key).where("first_word = 0 and words > 0")
    times = begun.groupBy(key, "row_no").count().groupBy(F.col(key).alias("_key")).agg(F.max("count").alias("_times"))
    # Held as one value, so that no column of the documents clashes with those made here.
    rows = documents.where(word_count(text_column) > 0).select(F.struct(*documents.columns).alias("_row"))
    return (rows.join(times, F.col("_row")[key].eqNullSafe(F.col("_key")))
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))).select("_row.*"))
