"""Text quality by compression with dictionaries of good and of bad text.

A text that resembles good text compresses better with a dictionary built from
good text than with one built from bad text. The difference between the two
compressed sizes, divided by the text's own size, is turned into the chance
that a reader would call the text good by isotonic regression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tradelens.llm.batches import add_columns
from tradelens.llm.samples import bounded_sample

LEVEL = 3
# Share of the score that rises evenly with the difference, so that equal steps keep an order.
SLOPE = 0.02


def size_differences(texts: list[str | None], good: bytes, bad: bytes) -> list[float]:
    """For each text, how many bytes a byte of it the good dictionary saves over the bad one."""
    packers = []
    for content in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False))
    found = []
    for text in texts:
        raw = (text or "").encode()
        with_good, with_bad = (len(p.compress(raw)) for p in packers)
        found.append((with_bad - with_good) / max(1, len(raw)))
    return found


def isotonic_steps(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing function of `values` closest to 0/1 `labels`: centres and heights of its steps."""
    order = np.argsort(values, kind="stable")
    steps: list[list[float]] = []  # sum of values, sum of labels, rows
    for value, label in zip(values[order], labels[order], strict=True):
        steps.append([value, label, 1])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
    sums, good, rows = np.array(steps).T
    return sums / rows, good / rows


@dataclass
class QualityModel:
    """Two dictionaries and the steps from size difference to probability."""

    good: bytes
    bad: bytes
    centres: np.ndarray
    heights: np.ndarray
    spread: float

    def score(self, differences: list[float]) -> np.ndarray:
        x = np.array(differences, float)
        even = 0.5 + np.arctan(x / self.spread) / np.pi
        return (1 - SLOPE) * np.interp(x, self.centres, self.heights) + SLOPE * even


def learn_quality(documents: DataFrame, labels: DataFrame, use: Column | None = None, label_column: str = "quality",
                  text_column: str = "text", key: str = "doc_id", sample_rows: int = 16_000,
                  passage_bytes: int = 4000, dictionary_bytes: int = 110_000) -> QualityModel:
    """Fit to documents labelled 1 (good) or 0 (bad), where `use` holds.

    About `sample_rows` labels are used, chosen by a hash. Half of their texts
    give passages of up to `passage_bytes` for the dictionaries; the other half,
    whole, calibrate the score. Needs texts of both labels.
    """
    use = F.lit(True) if use is None else use
    known = bounded_sample(labels.where(use & F.col(label_column).isin(0, 1)).select(key, label_column), key, sample_rows)
    # At most about `sample_rows` pairs of numbers.
    texts = documents.select(key, text_column).join(F.broadcast(known), key)
    half = F.pmod(F.xxhash64(key, F.lit(7)), F.lit(2))
    room = F.greatest(F.length(text_column) - passage_bytes, F.lit(0)) + 1
    passage = F.substring(text_column, (F.pmod(F.xxhash64(key), room) + 1).cast("int"), F.lit(passage_bytes))
    passages = texts.where((half == 0) & (F.length(text_column) > 50)).select(key, label_column, passage.alias("text"))
    samples: tuple[list[bytes], list[bytes]] = ([], [])
    for row in passages.orderBy(key).collect():
        samples[row[label_column]].append(row["text"].encode())
    bad, good = (_dictionary(s, dictionary_bytes) for s in samples)
    measured = add_columns(texts.where(half == 1), text_column, {"difference": DoubleType()},
                           lambda: lambda batch: [size_differences(batch, good, bad)])
    pairs = np.array([(r[0], r[1]) for r in measured.select("difference", label_column).collect()], float).reshape(-1, 2)
    if not len(pairs):
        pairs = np.array([(-1.0, 0.0), (1.0, 1.0)])
    centres, heights = isotonic_steps(pairs[:, 0], pairs[:, 1])
    return QualityModel(good, bad, centres, heights, float(pairs[:, 0].std()) or 1.0)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary trained on the samples, smaller where they are few; or some of them as they are."""
    size = min(size, sum(map(len, samples)) // 8)
    if len(samples) >= 50 and size >= 5000:
        return zstandard.train_dictionary(size, samples).as_bytes()
    return b"\n".join(samples)[-100_000:]


def score_quality(documents: DataFrame, model: QualityModel, text_column: str = "text", to: str = "score") -> DataFrame:
    """Add the chance, 0 to 1, that the text is good. Null and empty texts have a difference of 0."""
    def make():
        return lambda texts: [model.score(size_differences(texts, model.good, model.bad))]

    return add_columns(documents, text_column, {to: DoubleType()}, make)
