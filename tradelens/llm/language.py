"""Language identification with a linear-chain conditional random field.

Words are labelled with languages one by one, so texts that switch between
languages are told apart: features of a word's spelling (prefixes, suffixes,
character n-grams, lexicons of frequent words) give its scores, and learned
transitions say how readily neighbours differ. Forward-backward gives every
word's probability of each language; a text's language is the one with most
expected words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from tradelens.llm.batches import add_columns, word_parts

UNDETERMINED = "und"
FEATURES = 1 << 16
CACHED_WORDS = 250_000
# Texts are labelled in passages of this many words.
PASSAGE_WORDS = 128
# Words seen so often in the training passages, nearly always in one language, are in its lexicon.
LEXICON_COUNT, LEXICON_SHARE = 4, 0.9
WORDS = ArrayType(StructType().add("word", StringType()).add("lang", StringType()).add("score", DoubleType()))


def spelling(token: str) -> str:
    """The token's letters in lower case."""
    return (token if token.isalpha() else "".join(filter(str.isalpha, token))).lower()


def word_features(words: list[str], lexicon: dict[str, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and, in ascending order, the positions of the words that have them.

    The features are hashed pairs and triples of characters, the first and last
    three and four characters, and the lexicon that holds the word. The marks
    around a word make affixes of its outer n-grams.
    """
    codes = np.frombuffer("".join([f"\x02{w}\x03" for w in words]).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)
    owner, starts = np.repeat(np.arange(len(words)), sizes), ends - sizes
    hashed = codes * np.uint32(2654435761)
    for n in range(2, 6):
        hashed = (hashed[:-1] ^ codes[n - 1:]) * np.uint32(2654435761 + 2 * n) if len(hashed) > 1 else hashed[:0]
        if n <= 3:
            at = np.arange(len(hashed))
            yield hashed[inside := at + n <= ends[owner[:len(at)]]] >> 16, owner[:len(at)][inside]
        else:
            long = np.flatnonzero(sizes >= n)
            yield hashed[starts[long]] >> 16, long
            yield hashed[ends[long] - n] >> 16, long
    held = [(FEATURES + lexicon[w], k) for k, w in enumerate(words) if w in lexicon]
    yield tuple(np.array(held, np.int64).reshape(-1, 2).T)


def forward_backward(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and expected numbers of transitions.

    `scores` is (steps, passages, labels) and `real` tells words from padding,
    which only follows a passage's words.
    """
    steps, _, labels = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    ways = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[0] = local[0] / local[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        step = (ahead[t - 1] @ ways) * local[t]
        ahead[t] = step / step.sum(axis=1, keepdims=True)
    expected = np.zeros((labels, labels))
    for t in range(steps - 2, -1, -1):
        later = local[t + 1] * back[t + 1]
        step = later @ ways.T
        back[t] = np.where(real[t + 1][:, None], step / step.sum(axis=1, keepdims=True), 1)
        pair = ahead[t].T @ (later * (real[t + 1] / np.maximum((ahead[t] * step).sum(axis=1), 1e-30))[:, None])
        expected += pair * ways
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), expected


@dataclass
class LanguageModel:
    """Weights of the random field. A worker keeps the scores of words it has seen."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, int]
    rows: dict[str, int] = field(default_factory=dict)
    table: np.ndarray | None = None

    def __getstate__(self):
        return self.__dict__ | {"rows": {}, "table": None}

    def _scores(self, words: list[str]) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        for features, owner in word_features(words, self.lexicon):
            if len(owner):
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                scores[owner[first]] += np.add.reduceat(self.weights[features], first)
        return scores

    def _rows(self, tokens: list[str]) -> np.ndarray:
        """Rows of `table` with the tokens' scores; -1 for those without letters."""
        distinct = set(tokens)
        if self.table is None or len(self.rows) + len(distinct) > len(self.table):
            self.rows.clear()
            self.table = np.empty((CACHED_WORDS + len(distinct), len(self.languages)), np.float32)
        fresh = list(distinct.difference(self.rows))
        words = list(map(spelling, fresh))
        first = len(self.rows)
        if fresh:
            self.table[first:first + len(fresh)] = self._scores(words)
            self.rows.update((t, first + k if w else -1) for k, (t, w) in enumerate(zip(fresh, words, strict=True)))
        return np.fromiter(map(self.rows.__getitem__, tokens), np.int64, len(tokens))

    def word_probabilities(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """All tokens with letters, the number of their text, and their label probabilities."""
        split = list(map(str.split, texts))
        tokens = list(chain.from_iterable(split))
        rows = self._rows(tokens)
        kept = rows >= 0
        of_text = np.repeat(np.arange(len(texts)), list(map(len, split)))[kept]
        rows = rows[kept]
        if not len(rows):
            return [], of_text, np.empty((0, len(self.languages)))
        begins = np.searchsorted(of_text, of_text)
        place = np.arange(len(rows)) - begins
        step = place % PASSAGE_WORDS
        passage = np.cumsum(step == 0) - 1
        shape = (min(PASSAGE_WORDS, int(step.max()) + 1), int(passage[-1]) + 1)
        scores, real = np.zeros((*shape, len(self.languages)), np.float32), np.zeros(shape, bool)
        scores[step, passage], real[step, passage] = self.table[rows], True
        chances, _ = forward_backward(scores, real, self.transitions)
        return [t for t, k in zip(tokens, kept, strict=True) if k], of_text, chances[step, passage]

    def predict(self, texts: list[str | None]) -> list[list]:
        """Each text's language and the share of its words expected to be in it."""
        parts = [(k, part) for k, text in enumerate(texts) if text for part in word_parts(text)]
        sums, at = np.zeros((len(texts), len(self.languages))), 0
        while at < len(parts) and self.languages:
            stop, size = at, 0
            while stop < len(parts) and (size == 0 or size < 1_000_000):
                size += len(parts[stop][1])
                stop += 1
            _, of_part, chances = self.word_probabilities([p for _, p in parts[at:stop]])
            of_text = np.array([k for k, _ in parts[at:stop]], np.int64)[of_part]
            for j in range(len(self.languages)):
                sums[:, j] += np.bincount(of_text, chances[:, j], len(texts))
            at = stop
        total = sums.sum(axis=1)
        best = sums.argmax(axis=1) if self.languages else np.zeros(len(texts), int)
        return [[self.languages[b] if n else UNDETERMINED for b, n in zip(best, total, strict=True)],
                [min(1.0, float(s[b] / n)) if n else 0.0 for s, b, n in zip(sums, best, total, strict=True)]]

    def label(self, texts: list[str | None]) -> list[list]:
        """The words with letters of each text, each with its likeliest language and that one's probability."""
        labelled: list[list] = [[] for _ in texts]
        if self.languages:
            words, of_text, chances = self.word_probabilities([t or "" for t in texts])
            for word, k, chance in zip(words, of_text, chances, strict=True):
                best = int(chance.argmax())
                labelled[k].append({"word": word, "lang": self.languages[best], "score": float(chance[best])})
        return [labelled]


def training_passages(documents: DataFrame, use: Column, texts_each: int, passage_chars: int,
                      text_column: str, label_column: str, key: str) -> list[tuple[str, str]]:
    """A passage from each of at most `texts_each` texts of every language, at a place chosen by a hash."""
    room = F.greatest(F.length(text_column) - passage_chars, F.lit(0)) + 1
    mark = F.xxhash64(key)
    passages = documents.where(use & F.col(label_column).isNotNull() & F.col(text_column).rlike(r"\p{L}")).select(
        F.col(label_column).alias("lang"), mark.alias("mark"),
        F.substring(text_column, (F.pmod(mark, room) + 1).cast("int"), F.lit(passage_chars)).alias("text"))
    each = Window.partitionBy("lang").orderBy("mark", "text")
    chosen = passages.withColumn("n", F.row_number().over(each)).where(F.col("n") <= texts_each)
    return [(r.lang, r.text) for r in chosen.select("lang", "text", "mark").orderBy("mark", "lang", "text").collect()]


def learn_languages(documents: DataFrame, use: Column | None = None, texts_each: int = 800, passage_chars: int = 500,
                    text_column: str = "text", label_column: str = "lang", key: str = "doc_id",
                    rounds: int = 40, seed: int = 0) -> LanguageModel:
    """Fit the random field to labelled texts, where `use` holds.

    Reads every row but fits on `texts_each` passages of `passage_chars` characters
    for each language. The passages are cut into runs of 5 to 40 words and joined
    in random order, so that the transitions are learned from code-switched text.
    """
    passages = training_passages(documents, F.lit(True) if use is None else use, texts_each, passage_chars,
                                 text_column, label_column, key)
    languages = sorted({lang for lang, _ in passages})
    number = {lang: k for k, lang in enumerate(languages)}
    random = np.random.default_rng(seed)
    runs, seen = [], defaultdict(Counter)
    for lang, text in passages:
        words = [w for t in text.split()[1:-1] or text.split() if (w := spelling(t))]
        for word in words:
            seen[word][number[lang]] += 1
        while words:
            size = int(random.integers(5, 41))
            runs.append((number[lang], words[:size]))
            words = words[size:]
    if not runs:
        return LanguageModel(languages=[], weights=np.zeros((FEATURES, 0), np.float32), transitions=np.zeros((0, 0)), lexicon={})
    lexicon = {w: c.most_common(1)[0][0] for w, c in seen.items()
               if c.total() >= LEXICON_COUNT and c.most_common(1)[0][1] >= LEXICON_SHARE * c.total()}
    labelled = [(word, lang) for k in random.permutation(len(runs)) for lang, words in [runs[k]] for word in words]
    weights, transitions = _fit(labelled, lexicon, len(languages), rounds)
    return LanguageModel(languages, weights, transitions, lexicon)


def _fit(labelled: list[tuple[str, int]], lexicon: dict[str, int], labels: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the labels' likelihood, with a penalty on large weights, by Adam steps over all passages."""
    steps = 64
    passages = -(-len(labelled) // steps)
    index: dict[str, int] = {}
    types = np.array([index.setdefault(word, len(index)) for word, _ in labelled])
    flat, owner = map(np.concatenate, zip(*word_features(list(index), lexicon), strict=True))
    by_owner, by_feature = np.argsort(owner, kind="stable"), np.argsort(flat, kind="stable")
    of_word, starts = flat[by_owner], np.searchsorted(owner[by_owner], np.arange(len(index)))
    of_feature = owner[by_feature]
    used, first = np.unique(flat[by_feature], return_index=True)
    at = np.arange(len(labelled))
    step, passage = at % steps, at // steps
    real = np.zeros((steps, passages), bool)
    real[step, passage] = True
    gold = np.array([label for _, label in labelled])
    truth = np.eye(labels)[gold]
    follows = np.zeros((labels, labels))
    inner = np.flatnonzero(step[1:] > 0)
    np.add.at(follows, (gold[inner], gold[inner + 1]), 1)

    weights, transitions = np.zeros((FEATURES + labels, labels), np.float32), np.zeros((labels, labels))
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights[used], transitions)]
    for k in range(1, rounds + 1):
        scores = np.zeros((steps, passages, labels), np.float32)
        scores[step, passage] = np.add.reduceat(weights[of_word], starts)[types]
        chances, expected = forward_backward(scores, real, transitions)
        rest = truth - chances[step, passage]
        by_type = np.stack([np.bincount(types, rest[:, j], len(index)) for j in range(labels)], axis=1).astype(np.float32)
        up = np.add.reduceat(by_type[of_feature], first) / len(labelled) - 1e-6 * weights[used]
        slopes = [up, (follows - expected) / len(labelled) - 1e-6 * transitions]
        moves = []
        for slope, moment in zip(slopes, moments, strict=True):
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.01 * (slope ** 2 - moment[1])
            moves.append(0.15 * (moment[0] / (1 - 0.9 ** k)) / (np.sqrt(moment[1] / (1 - 0.99 ** k)) + 1e-8))
        weights[used] += moves[0]
        transitions += moves[1]
    return weights, transitions


def identify_language(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1); texts that are null or without letters get `und` and 0."""
    return add_columns(documents, text_column, {"lang_pred": StringType(), "score": DoubleType()}, lambda: model.predict)


def label_words(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add `words`: every word with letters, its language and the probability of that."""
    return add_columns(documents, text_column, {"words": WORDS}, lambda: model.label)
