"""Removing passages that repeat earlier text, word by word and over a whole corpus.

Repeated windows of a given length are found by doubling. First, windows of half
the length are compared: of those inside each full window only the one with the
smallest hash, which equal windows share, so few are sent. Only where such a half
window occurs more than once are windows of the full length compared. Of equal
windows the earliest stays and the words of all others go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.batches import slices
from tradelens.llm.hashing import Words, mixed, run_hashes

OTHER = np.uint64(0xA24BAED4963EE407)


def least_halves(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where full windows start, and where the smallest half window inside each starts."""
    half = window // 2
    text = np.repeat(np.arange(len(words.edges) - 1), np.diff(words.edges))
    starts = np.arange(len(text))
    starts = starts[words.edges[text + 1] - starts >= window] if len(text) else starts
    if not len(starts):
        return starts, starts
    halves = mixed(run_hashes(words.hashes(), half))
    # Minima over runs of half windows by doubling; ties go to the first, at the same place in equal windows.
    best, reach, wanted = np.arange(len(halves)), 1, window - half + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        left, right = best[:-step], best[step:]
        best = np.where(halves[right] < halves[left], right, left)
        reach += step
    return starts, best[starts]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield part, Words.of(part.column("text"))


def _spread(part: pa.RecordBatch, words: Words, column: str) -> tuple[np.ndarray, np.ndarray]:
    """For a column of word positions in each text: the rows, and the positions among all words."""
    lists = part.column(column)
    row = np.repeat(np.arange(part.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return row, words.edges[row] + lists.flatten().to_numpy(zero_copy_only=False)


def _half_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _texts(batches):
            _, at = least_halves(words, window)
            at = np.unique(at)
            row = np.searchsorted(words.edges, at, side="right") - 1
            known = part.column("doc_id").take(pa.array(row))
            halves = run_hashes(words.hashes(), window // 2)[at]
            yield pa.RecordBatch.from_pydict({
                "half": halves.view(np.int64), "doc_id": known, "at": (at - words.edges[row]).astype(np.int32)})
    return run


def _full_windows(window: int):
    """Windows around repeated half windows. Those that repeat an earlier one in the same batch are marked.

    Marked windows are settled, so however often a passage occurs, each batch
    sends few of its windows to the same place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _texts(batches):
            starts, best = least_halves(words, window)
            _, repeated = _spread(part, words, "halves")
            starts = starts[np.isin(best, repeated)]
            if not len(starts):
                continue
            row = np.searchsorted(words.edges, starts, side="right") - 1
            ids = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[row]
            at = starts - words.edges[row]
            hashes = words.hashes()
            keys = mixed(run_hashes(hashes, window))[starts]
            checks = mixed(run_hashes(mixed(hashes ^ OTHER), window))[starts] >> np.uint64(33)
            order = np.lexsort((at, ids, checks, keys))
            keys, checks, ids, at = keys[order], checks[order], ids[order], at[order]
            first = np.append(True, (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1]))
            leader = np.flatnonzero(first)[np.cumsum(first) - 1]
            settled = (ids != ids[leader]) | (at != at[leader])
            keys[settled] = mixed(keys[settled] + at[settled].astype(np.uint64) + ids[settled].astype(np.uint64) * OTHER)
            yield pa.RecordBatch.from_pydict({
                "key": keys.view(np.int64), "check": np.where(settled, -1, checks.astype(np.int64)).astype(np.int32),
                "doc_id": ids, "at": at.astype(np.int32)})
    return run


def _removed(words: Words, starts: np.ndarray, window: int, whole: np.ndarray) -> np.ndarray:
    """Which words lie in a window from one of `starts` or in a text that goes whole."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    text = np.repeat(np.arange(len(words.edges) - 1), np.diff(words.edges))
    return (np.cumsum(change[:-1]) > 0) | whole[text]


def kept_texts(words: Words, gone: np.ndarray) -> list[bytes]:
    """Each text's other words, joined by single spaces."""
    kept = np.flatnonzero(~gone)
    count = np.searchsorted(kept, words.edges)
    last = np.zeros(len(kept), bool)
    last[count[1:][np.diff(count) > 0] - 1] = True
    # Each kept word takes the byte after it along as its space, but for a text's last.
    change = np.zeros(len(words.data) + 2, np.int8)
    change[words.starts[kept]] += 1
    ends = words.ends[kept] + ~last
    np.subtract.at(change, ends, 1)
    inside = np.cumsum(change[:-2], dtype=np.int8) > 0
    data = words.data.copy()
    data[(words.ends[kept])[~last]] = 32
    data = data[inside].tobytes()
    sizes = np.append(0, np.cumsum(ends - words.starts[kept]))
    return [data[a:b] for a, b in zip(sizes[count[:-1]], sizes[count[1:]], strict=True)]


def _clean(window: int, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _texts(batches):
            _, starts = _spread(part, words, "later")
            total = np.diff(words.edges)
            whole = part.column("is_copy").to_numpy(zero_copy_only=False).astype(bool) & (total >= window)
            gone = _removed(words, starts, window, whole)
            removed = np.append(0, np.cumsum(gone))[words.edges]
            kept = kept_texts(words, gone)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_words": total.astype(np.int64), "n_removed": np.diff(removed).astype(np.int64),
                "kept": pa.array([hashlib.sha256(k).hexdigest() for k in kept] if digest else [k.decode() for k in kept], pa.string())})
    return run


def remove_repeats(documents: DataFrame, window: int = 20, digest: bool = False) -> DataFrame:
    """Remove every word covered by a window of `window` words that also starts earlier.

    Earlier means in a document of smaller doc_id, or in the same one before.
    `documents` has unique integer `doc_id` and `text`; the result has a row for each
    with `n_words`, `n_removed` and `kept`: the other words joined by spaces, or with
    `digest` the SHA-256 of that in hexadecimal. Windows are judged on the input.
    Null texts have no words. A document without an id is compared with none.
    """
    # Every join below is on doc_id, so the texts move once.
    texts = documents.select("doc_id", "text").repartition("doc_id")
    equal = documents.select("doc_id", F.md5(F.col("text").cast("binary")).alias("content"))
    first = equal.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = equal.join(first, "content").where("doc_id > first").select("doc_id", F.lit(True).alias("copy")).distinct()
    marked = texts.join(copies, "doc_id", "left").withColumn("is_copy", F.coalesce("copy", F.lit(False))).drop("copy")
    single = marked.withColumn("text", F.when(~F.col("is_copy") & F.col("doc_id").isNotNull(), F.col("text"))).drop("is_copy")

    halves = single.mapInArrow(_half_windows(window), "half long, doc_id long, at int")
    # A key of its own makes the join shuffle both sides anew; Spark then splits a very common half window.
    key = F.bitwise_not("half").alias("key")
    repeated = halves.groupBy("half").count().where("count > 1").select(key)
    places = halves.select(key, "doc_id", "at").join(repeated, "key", "left_semi").groupBy("doc_id").agg(
        F.collect_list("at").alias("halves"))
    windows = single.join(places, "doc_id", "left").mapInArrow(
        _full_windows(window), "key long, check int, doc_id long, at int")
    among_equal = Window.partitionBy("key", "check").orderBy("doc_id", "at")
    later = windows.withColumn("rank", F.rank().over(among_equal)).where("check = -1 or rank > 1")
    starts = later.groupBy("doc_id").agg(F.collect_list("at").alias("later"))
    return marked.join(starts, "doc_id", "left").mapInArrow(
        _clean(window, digest), "doc_id long, n_words long, n_removed long, kept string")
