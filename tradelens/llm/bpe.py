"""Byte-level BPE encoding and decoding with a published rank file.

Texts are cut into pieces as the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

would cut them, but without a regex: every character gets a class, most
boundaries follow from the classes of neighbours, and an automaton finds where
contractions end. Its transitions are composed by an associative scan, so whole
batches of texts are cut with array operations. Each piece is then merged by
rank, once for each distinct piece while it stays in the cache.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from collections import defaultdict
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from tradelens.llm.batches import PART_CHARS, add_columns, word_parts

LETTER, NUMBER, OTHER, BLANK, SPACE = range(5)  # BLANK is U+0020, SPACE any other white space

# Pieces of at least this many bytes are merged with a heap.
LONG_PIECE = 48
CACHED_PIECES = 300_000


@cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            table[code] = LETTER
        elif kind == "N":
            table[code] = NUMBER
        elif kind == "Z":
            table[code] = SPACE
    table[[*range(9, 14), 0x85]] = SPACE
    table[0x20] = BLANK
    return table


# The contraction automaton. States: in an ordinary piece, one or two letters of
# a contraction still to come, contraction complete. A transition function maps
# the four states to states and is packed into one byte, two bits a state.
PLAIN, ONE_LEFT, TWO_LEFT, COMPLETE = range(4)


def _pack(*targets: int) -> int:
    return sum(target << 2 * state for state, target in enumerate(targets))


STEP = _pack(PLAIN, COMPLETE, ONE_LEFT, PLAIN)
TO_PLAIN, TO_ONE, TO_TWO = (_pack(*[state] * 4) for state in (PLAIN, ONE_LEFT, TWO_LEFT))


@cache
def _compositions() -> np.ndarray:
    """Entry 256 * f + g is the function that applies f and then g."""
    f, g = np.divmod(np.arange(65536), 256)
    return sum(((g >> 2 * ((f >> 2 * state) & 3)) & 3) << 2 * state for state in range(4)).astype(np.uint8)


def compose_prefixes(functions: np.ndarray, width: int = 64) -> np.ndarray:
    """For every position, the composition of all functions up to it.

    Composition is associative, so rows of `width` functions are scanned side
    by side; then the rows' totals are scanned and put in front of each row.
    """
    n = len(functions)
    if n <= 1:
        return functions.copy()
    table = _compositions()
    rows = -(-n // width)
    padded = np.full(rows * width, STEP, np.uint8)
    padded[:n] = functions
    grid = np.ascontiguousarray(padded.reshape(rows, width).T)
    for k in range(1, width):
        grid[k] = table[(grid[k - 1].astype(np.uint16) << 8) | grid[k]]
    if rows > 1:
        before = compose_prefixes(grid[-1], width)[:-1].astype(np.uint16) << 8
        grid[:, 1:] = table[before[None, :] | grid[:, 1:]]
    return grid.T.reshape(-1)[:n]


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces begin in the code points of texts laid end to end.

    `text_starts` holds the offset of every text that isn't empty.
    """
    n = len(codes)
    if not n:
        return np.empty(0, np.int64)
    kinds = character_classes()[codes]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    white = kinds >= BLANK
    before = np.concatenate(([SPACE], kinds[:-1]))
    last_white = white & ~first[1:] & ~np.append(white[1:], True)
    starts = np.where(
        white,
        (before < BLANK) | last_white,
        (before != kinds) & (before != BLANK),
    )
    starts |= first[:n]

    functions = np.full(n, STEP, np.uint8)
    functions[text_starts] = TO_PLAIN
    marks = np.flatnonzero((codes == ord("'")) & starts)
    after = np.zeros((2, len(marks)), codes.dtype)
    for k in (1, 2):
        inside = marks + k < n
        at = marks[inside] + k
        after[k - 1, inside] = np.where(first[at], 0, codes[at])
    after[1, after[0] == 0] = 0
    one = np.isin(after[0], [ord(c) for c in "stmd"])
    two = np.zeros(len(marks), bool)
    for pair in ("re", "ve", "ll"):
        two |= (after[0] == ord(pair[0])) & (after[1] == ord(pair[1]))
    if not (one | two).any():
        return np.flatnonzero(starts)
    functions[marks[one]] = TO_ONE
    functions[marks[two]] = TO_TWO
    states = compose_prefixes(functions) & 3  # every text begins in PLAIN
    previous = np.concatenate(([PLAIN], states[:-1]))
    starts = (previous == COMPLETE) | (starts & (previous == PLAIN)) | first[:n]
    return np.flatnonzero(starts)


class Vocabulary:
    """Token ids by their bytes, and the ids that adjacent pairs of tokens merge into."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.none = max(self.tokens) + 1  # above every rank: no merge
        self.bytes = np.array([self.ranks[bytes([k])] for k in range(256)])
        pairs = sorted(
            (self.key(left, right), rank)
            for token, rank in self.ranks.items()
            for k in range(1, len(token))
            if (left := self.ranks.get(token[:k])) is not None and (right := self.ranks.get(token[k:])) is not None
        )
        self.pair_keys, self.pair_ranks = np.array([*pairs, (2**62, self.none)]).T.copy()

    def key(self, left, right):
        return left * (self.none + 1) + right

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, or `none`."""
        keys = self.key(left, right)
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], self.none)


@lru_cache(maxsize=2)
def vocabulary(rank_lines: bytes) -> Vocabulary:
    """Kept between tasks, as building it takes longer than a small task."""
    return Vocabulary(rank_lines)


def packed(ids) -> bytes:
    return np.asarray(ids, np.int32).tobytes()


def merge_together(pieces: list[bytes], vocab: Vocabulary) -> list[bytes]:
    """Merge many short pieces side by side.

    In each round every piece joins its adjacent pair of lowest rank, leftmost
    first; pieces without a pair that has a rank leave. A row holds a piece's
    tokens at the positions of their first bytes, with links to the neighbours.
    """
    lengths = np.array([len(p) for p in pieces])
    width = int(lengths.max()) + 2  # one dead column at each end
    filled = np.arange(width)[None, :] - 1
    filled = (filled >= 0) & (filled < lengths[:, None])
    tokens = np.full((len(pieces), width), vocab.none, np.int64)
    tokens[filled] = vocab.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
    following = np.tile(np.arange(1, width + 1), (len(pieces), 1))
    leading = np.tile(np.arange(-1, width - 1), (len(pieces), 1))
    pairs = np.full(tokens.shape, vocab.none, np.int64)
    pairs[:, :-1] = vocab.merged(tokens[:, :-1], tokens[:, 1:])
    live = np.arange(len(pieces))
    while len(live):
        at = pairs[live].argmin(axis=1)
        rank = pairs[live, at]
        live, at, rank = (x[rank < vocab.none] for x in (live, at, rank))
        gone = following[live, at]
        right, left = following[live, gone], leading[live, at]
        tokens[live, at], tokens[live, gone], pairs[live, gone] = rank, vocab.none, vocab.none
        following[live, at], leading[live, right] = right, at
        pairs[live, at] = vocab.merged(rank, tokens[live, right])
        pairs[live, left] = vocab.merged(tokens[live, left], rank)
    kept = tokens < vocab.none
    flat, ends = packed(tokens[kept]), (4 * np.cumsum(kept.sum(axis=1))).tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> bytes:
    """The same merges in n log n steps, for pieces without a break for long."""
    n = len(piece)
    end, left = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[piece[i:i + 2]], i, i + 1, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, middle, stop = heapq.heappop(heap)
        if end[i] != middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, -1
        if stop < n:
            left[stop] = i
            if (joined := piece[i:end[stop]]) in ranks:
                heapq.heappush(heap, (ranks[joined], i, stop, end[stop]))
        if left[i] >= 0 and (joined := piece[left[i]:stop]) in ranks:
            heapq.heappush(heap, (ranks[joined], left[i], i, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return packed(ids)


class PieceIds(dict):
    """Token ids of text pieces as packed 32-bit integers; pieces not seen before are merged together."""

    def __init__(self, vocab: Vocabulary):
        super().__init__()
        self.vocab = vocab

    def learn(self, pieces: list[str]) -> None:
        if len(self) > CACHED_PIECES:
            self.clear()
        short: dict[int, list[str]] = defaultdict(list)
        for piece in set(pieces).difference(self):
            raw = piece.encode()
            if (whole := self.vocab.ranks.get(raw)) is not None:
                self[piece] = packed(whole)
            elif len(raw) >= LONG_PIECE:
                self[piece] = merge_long(raw, self.vocab.ranks)
            else:
                short[len(raw) // 8].append(piece)
        for group in short.values():
            for k in range(0, len(group), 20_000):
                part = group[k:k + 20_000]
                self.update(zip(part, merge_together([p.encode() for p in part], self.vocab), strict=True))


class Encoder:
    """Encodes lists of texts; holds one cache for all of them."""

    def __init__(self, vocab: Vocabulary):
        self.ids_of = PieceIds(vocab)

    def _encode_parts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces, the number of ids of each piece, and of pieces of each text."""
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) for t in texts])
        begins = ends - [len(t) for t in texts]
        starts = piece_starts(codes, begins[begins < ends])
        edges = starts.tolist()
        pieces = [joined[a:b] for a, b in zip(edges, [*edges[1:], len(joined)], strict=False)]
        self.ids_of.learn(pieces)
        ids = list(map(self.ids_of.__getitem__, pieces))
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        return flat, counts, np.searchsorted(starts, ends) - np.searchsorted(starts, begins)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and the offsets at which each text's ids begin and end."""
        parts = [word_parts(t) for t in texts]
        flats, tokens, group, held = [], [], [], 0
        for part in chain.from_iterable(parts):
            group.append(part)
            held += len(part)
            if len(part) >= PART_CHARS or held >= 4 * PART_CHARS:
                self._flush(group, flats, tokens)
                held = 0
        self._flush(group, flats, tokens)
        per_part = np.concatenate(tokens) if tokens else np.empty(0, np.int64)
        edges = np.concatenate(([0], np.cumsum(per_part)))
        return np.concatenate([np.empty(0, np.int32), *flats]), edges[np.cumsum([0, *map(len, parts)])]

    def _flush(self, group: list[str], flats: list, tokens: list) -> None:
        if group:
            flat, counts, pieces = self._encode_parts(group)
            sums = np.concatenate(([0], np.cumsum(counts)))
            ends = np.cumsum(pieces)
            flats.append(flat)
            tokens.append(sums[ends] - sums[ends - pieces])
            group.clear()


def encode_texts(documents: DataFrame, rank_file: str, text_column: str = "text",
                 to: str = "token_ids") -> DataFrame:
    """Add each text's token ids as an array of integers.

    A null or empty text gets an empty array. All rows and other columns stay; a
    column that already has the name `to` is replaced. The rank file is read
    on the driver and sent to the tasks: its size is that of the vocabulary.
    """
    with open(rank_file, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def make():
        encoder = Encoder(vocabulary(shared.value))

        def run(texts: list[str | None]) -> list[pa.Array]:
            flat, offsets = encoder.encode([t or "" for t in texts])
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))]

        return run

    return add_columns(documents, text_column, {to: ArrayType(IntegerType())}, make)


def decode_ids(documents: DataFrame, rank_file: str, ids_column: str = "token_ids",
               to: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids stands for; null and empty arrays give no bytes.

    Ids outside the vocabulary fail the job, since their bytes are unknown.
    """
    with open(rank_file, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    documents = documents.drop(*[c for c in documents.columns if c.lower() == to.lower()])
    schema = documents.withColumn(to, F.lit(b"").cast(BinaryType())).schema
    position = documents.columns.index(ids_column)

    def run(batches):
        token_of = vocabulary(shared.value).tokens
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                column = part.column(position)
                flat = list(map(token_of.__getitem__, column.flatten().to_pylist()))
                ends = np.cumsum([0 if n is None else n for n in pa.compute.list_value_length(column).to_pylist()])
                texts = [b"".join(flat[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, to])

    return documents.mapInArrow(run, schema)
