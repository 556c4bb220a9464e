"""Short codes for vectors by product quantisation, with orchard search for the nearest entry.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry in a small codebook. Codebooks are learned by turns: all parts are
assigned to entries, and each entry becomes the mean of its parts. All of it is
done in whole numbers, so every run gives the same codes.

The search keeps for every entry the list of all entries, nearest first. It walks
along the list of the best entry so far, jumps to the list of a better one, skips
what it has seen, and stops where the list is beyond twice the distance to the
best: by the triangle inequality nothing after that can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.samples import checkpointed

PARTS, ENTRIES, TURNS, STEPS = 8, 16, 6, 4096
# Components beyond this count as this, in steps, so that squared distances fit 64 bits.
LARGEST = 1 << 26


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and the squared distance to it; of equally near ones, the first."""
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    # A quarter of the squared distance, rounded up, so that it compares with the point's own.
    reach = -(-np.take_along_axis(between, lists, axis=1) // 4)
    best, place = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    far = ((points - entries[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(points), len(entries)), bool)
    seen[:, 0] = True
    walking = np.arange(len(points))
    while len(walking):
        walking = walking[(place[walking] < len(entries))]
        walking = walking[reach[best[walking], place[walking]] <= far[walking]]
        entry = lists[best[walking], place[walking]]
        place[walking] += 1
        new = ~seen[walking, entry]
        at, entry = walking[new], entry[new]
        seen[at, entry] = True
        found = ((points[at] - entries[entry]) ** 2).sum(axis=1)
        better = (found < far[at]) | ((found == far[at]) & (entry < best[at]))
        at = at[better]
        best[at], far[at], place[at] = entry[better], found[better], 0
    return best, far


@dataclass
class Codebooks:
    """For each part of a vector, the entries that stand for it: parts x entries x width."""

    entries: np.ndarray
    length: int

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries nearest to each vector's parts, and their squared distances: vectors x parts."""
        parts, _, width = self.entries.shape
        found = [nearest_entries(vectors[:, k * width:(k + 1) * width], self.entries[k]) for k in range(parts)]
        codes, far = zip(*found, strict=True)
        return np.stack(codes, axis=1), np.stack(far, axis=1)

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position, joined by commas."""
        return sha256(",".join(map(str, self.entries.reshape(-1).tolist())).encode()).hexdigest()


def whole_steps(column: pa.Array, length: int) -> np.ndarray:
    """Vectors as whole numbers of steps, rounded down; zeros fill up what parts can't share evenly."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = values.reshape(len(column), len(values) // max(len(column), 1))
    steps = np.clip(np.floor(values * STEPS), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(steps, ((0, 0), (0, length - steps.shape[1])))


def finite(vector: str) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & (F.size(vector) > 0), F.lit(False))


def _sums(books: Codebooks):
    """What a task's vectors add to the means: one row for each entry's count and for each of its components."""
    parts, entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = whole_steps(batch.column(0), books.length)
            codes, _ = books.assign(vectors)
            for k in range(parts):
                counted = np.column_stack([vectors[:, k * width:(k + 1) * width], np.ones(len(vectors), np.int64)])
                np.add.at(totals[k], codes[:, k], counted)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.reshape(-1)[used])], names=["slot", "total"])
    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors that take part: finite, and as long as the one of smallest vec_id among these."""
    known = vectors.where(finite("embedding"))
    first = known.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    return known.where(F.size("embedding") == (first[0] if first else 0))


def learn_codebooks(usable: DataFrame, parts: int = PARTS, entries: int = ENTRIES, turns: int = TURNS) -> Codebooks | None:
    """Learn codebooks from all of `usable` (vec_id, embedding), starting with the vectors of smallest vec_id.

    Each turn reads the vectors once and brings back one sum for each component of the
    codebooks, whatever the number of vectors. Entries without parts stay as they are;
    fewer vectors than entries give fewer entries, none give no codebooks.
    """
    first = usable.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    if not first:
        return None
    length = -(-len(first[0]["embedding"]) // parts) * parts
    start = whole_steps(pa.array([r["embedding"] for r in first]), length)
    books = Codebooks(start.reshape(len(first), parts, -1).transpose(1, 0, 2).copy(), length)
    for _ in range(turns):
        found = usable.select("embedding").mapInArrow(_sums(books), "slot long, total long").groupBy("slot").agg(F.sum("total")).collect()
        shape = books.entries.shape
        totals = np.zeros(shape[0] * shape[1] * (shape[2] + 1), np.int64)
        for slot, total in found:
            totals[slot] = total
        totals = totals.reshape(shape[0], shape[1], -1)
        counts = totals[:, :, -1:]
        books = Codebooks(np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books.entries), length)
    return books


def _codes(books: Codebooks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, far = books.assign(whole_steps(batch.column("embedding"), books.length))
            made = [pa.array([row.tobytes().hex() for row in codes.astype(np.uint8)], pa.string()), pa.array(far.sum(axis=1))]
            kept = [n for n in batch.schema.names if n != "embedding"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *made], names=[*kept, "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, turns: int = TURNS) -> DataFrame:
    """Learn codebooks from `vectors` (vec_id, embedding, label) and give every vector's code.

    Returns `vec_id`, `label`, `code` (two hex digits for each part), `error` (squared
    distance to what the code stands for), `label_error` (the errors of all vectors with
    this label, null labels together) and `codebooks_sha256`.

    Vectors that are null, empty or hold null or non-finite components go, and so do those
    not as long as the first by vec_id. Rows with equal vec_id each get a code. At most
    256 entries fit a code. Without usable vectors there are no rows.
    """
    usable = usable_vectors(vectors.select("vec_id", "label", "embedding"))
    books = learn_codebooks(usable, parts, entries, turns)
    schema = usable.drop("embedding").schema.add("code", "string").add("error", "long")
    if not books:
        coded, digest = usable.sparkSession.createDataFrame([], schema), ""
    else:
        coded, digest = checkpointed(usable.mapInArrow(_codes(books), schema)), books.digest()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["_label"])).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
