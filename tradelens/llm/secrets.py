"""Secrets in texts: stated patterns, and credential formats learned as automata.

Patterns find assignments (`password=...`), cloud access keys and long hex
strings. The values they find train a probabilistic automaton by grammar
inference: the values form a prefix tree, whose states are merged where the
ways to go on from them are statistically alike. An automaton of ordinary long
words is inferred in the same way. A long token outside the patterns' spans
counts as a secret if the credential automaton explains it far better.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from tradelens.llm.batches import add_columns
from tradelens.llm.samples import bounded_sample

ASSIGN, ACCESS, HEX, FORMAT = KINDS = ("assign", "access", "hex", "format")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEAST_VALUE = 6
# Access keys of 20 characters or more and hex strings of 24 or more lie inside a run of these.
# Shorter runs say too little about their format to be told from words, and aren't scored.
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")

SPANS = ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType())
                  .add("score", DoubleType()))


def pattern_spans(text: str, tokens: list[re.Match]) -> list[tuple[str, int, int]]:
    """Spans of the stated patterns; `tokens` are the matches of TOKEN in the text."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in ASSIGNED_NAMES):
        spans += [(ASSIGN, *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    for token in tokens:
        for kind, pattern in ((ACCESS, ACCESS_KEY), (HEX, HEX_STRING)):
            spans += [(kind, *m.span()) for m in pattern.finditer(text, *token.span())]
    return spans


def outside(tokens: list[re.Match], spans: list[tuple[int, int]]) -> list[re.Match]:
    """The tokens that none of the spans touches; tokens come in order, spans in any."""
    free, spans, at, reach = [], sorted(spans), 0, 0
    for token in tokens:
        while at < len(spans) and spans[at][0] < token.end():
            reach = max(reach, spans[at][1])
            at += 1
        if reach <= token.start():
            free.append(token)
    return free


# Symbols of the automata: classes of characters that formats treat alike.
CLASSES = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+", "/", "_", "=", "-", ".")
SYMBOL_OF = {char: k for k, chars in enumerate(CLASSES) for char in chars}
END = len(CLASSES)
# States with other numbers of visits than these differ only by chance more often than not.
CONFIDENCE = 0.05
UNSEEN = 1e-3


class FormatAutomaton:
    """A probabilistic automaton inferred from example strings (ALERGIA).

    `counts[state][symbol]` says how often examples went on from the state with
    the symbol, END where they ended; `targets[state][symbol]` is the next state.
    """

    def __init__(self, examples: list[str]):
        self.counts: list[Counter] = [Counter()]
        self.targets: list[dict[int, int]] = [{}]
        for example in examples:
            state = 0
            for char in example:
                symbol = SYMBOL_OF[char]
                self.counts[state][symbol] += 1
                if symbol not in self.targets[state]:
                    self.targets[state][symbol] = len(self.counts)
                    self.counts.append(Counter())
                    self.targets.append({})
                state = self.targets[state][symbol]
            self.counts[state][END] += 1
        self._merge_states()

    def _merge_states(self) -> None:
        """Merge each state, nearest to the root first, into the first kept one it is compatible with."""
        kept, border = [0], sorted((t, 0, s) for s, t in self.targets[0].items())
        while border:
            state, parent, symbol = border.pop(0)
            into = next((k for k in kept if self._compatible(k, state)), None)
            if into is None:
                kept.append(state)
                border += [(t, state, s) for s, t in self.targets[state].items()]
            else:
                self.targets[parent][symbol] = into
                self._fold(into, state)
                # Folding can have given kept states new successors.
                border = [(t, k, s) for k in kept for s, t in self.targets[k].items() if t not in kept]
            border.sort()

    def _compatible(self, a: int, b: int) -> bool:
        """Whether all ways to go on from both states agree within Hoeffding's bound."""
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            n, m = self.counts[a].total(), self.counts[b].total()
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / CONFIDENCE)) * (n ** -0.5 + m ** -0.5)
            if any(abs(self.counts[a][s] / n - self.counts[b][s] / m) > bound for s in {*self.counts[a], *self.counts[b]}):
                return False
            # The second state is the root of a tree, so this ends.
            pending += [(self.targets[a][s], t) for s, t in self.targets[b].items() if s in self.targets[a]]
        return True

    def _fold(self, into: int, tree: int) -> None:
        pending = [(into, tree)]
        while pending:
            a, b = pending.pop()
            self.counts[a].update(self.counts[b])
            for symbol, target in self.targets[b].items():
                if symbol in self.targets[a]:
                    pending.append((self.targets[a][symbol], target))
                else:
                    self.targets[a][symbol] = target

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the chance of the string, characters of a class being equally likely."""
        state, total = 0, 0.0
        for symbol in [*map(SYMBOL_OF.__getitem__, text), END]:
            counts = self.counts[state] if state is not None else Counter()
            n = counts.total()
            total += math.log(((1 - UNSEEN) * counts[symbol] / n if n else 0) + UNSEEN / (END + 1))
            if symbol != END:
                total -= math.log(len(CLASSES[symbol]))
                state = self.targets[state].get(symbol) if state is not None else None
        return total


def _half(example: str) -> int:
    return zlib.crc32(example.encode()) % 2


def _held_out(examples: list[str]) -> tuple[FormatAutomaton, FormatAutomaton]:
    """For the strings of each half, an automaton inferred from the examples of the other half."""
    return tuple(FormatAutomaton([e for e in examples if _half(e) != k]) for k in (0, 1))


def _difference(token: str, credential: FormatAutomaton, word: FormatAutomaton) -> float:
    return (credential.log_likelihood(token) - word.log_likelihood(token)) / len(token)


# Up to this share of the long words outside the patterns can be credentials that no pattern states.
UNSTATED, ROUNDS = 0.1, 10


@dataclass
class SecretFormats:
    """What credentials and ordinary long words look like; without examples, nothing is a credential.

    The words may hold credentials that no pattern states. Those that look like
    credentials to automata inferred without them are taken out, again and again as
    the others then stand out more, so that they don't vouch for themselves.
    `threshold` is the least score of a credential: halfway between the likest word
    left and the least typical tenth of the credentials, held out in the same way.
    """

    credentials: list[str]
    words: list[str]

    def __post_init__(self):
        self.threshold = math.inf
        if not self.credentials:
            return
        credential, room = _held_out(self.credentials), int(len(self.words) * UNSTATED)
        for _ in range(ROUNDS):
            word = _held_out(self.words)
            scored = sorted(((_difference(w, credential[_half(w)], word[_half(w)]), w) for w in self.words), reverse=True)
            taken = sum(score > 0 for score, _ in scored[:room])
            if not taken:
                break
            self.words, room = [w for _, w in scored[taken:]], room - taken
        highest = max([0.0, *(score for score, _ in scored[taken:])])
        typical = sorted(_difference(c, credential[_half(c)], word[_half(c)]) for c in self.credentials)
        # Where most credentials don't stand out from words, there is no format to go by.
        if typical[len(typical) // 2] > highest:
            self.threshold = highest + max(0.25, (typical[len(typical) // 10] - highest) / 2)

    @cached_property
    def automata(self) -> tuple[FormatAutomaton, FormatAutomaton]:
        return FormatAutomaton(self.credentials), FormatAutomaton(self.words)

    def score(self, token: str) -> float:
        """How much likelier the token is as a credential, in nats a character."""
        return _difference(token, *self.automata)


def learn_formats(documents: DataFrame, text_column: str = "text", key: str = "doc_id",
                  sample_rows: int = 20_000, examples: int = 4_000) -> SecretFormats:
    """Learn the formats from about `sample_rows` documents and at most `examples` strings of each sort.

    At most ten strings of each sort count for a document, and none of over 256 characters.
    Repeated strings count once, null and empty texts have none, and without any
    credentials nothing counts as one.
    """
    def make():
        def run(texts):
            found = [[], []]
            for text in texts:
                tokens = list(TOKEN.finditer(text or ""))
                spans = pattern_spans(text or "", tokens)
                values = [text[a:b] if kind != ASSIGN else ASSIGNMENT.match(text, a)[2] for kind, a, b in spans]
                found[0].append(values[:10])
                found[1].append([m[0] for m in outside(tokens, [s[1:] for s in spans])[:10]])
            return found
        return run

    sample = bounded_sample(documents.select(key, text_column), key, sample_rows)
    both = add_columns(sample, text_column, {"credential": ArrayType(StringType()), "word": ArrayType(StringType())}, make)
    found = both.select(F.explode(F.array(
        F.struct(F.lit(True).alias("secret"), F.col("credential").alias("values")),
        F.struct(F.lit(False).alias("secret"), F.col("word").alias("values")))).alias("x"))
    strings = found.select("x.secret", F.explode("x.values").alias("value")).where(F.length("value") <= 256).distinct()
    sides = [[r[0] for r in strings.where(side).select("value").orderBy(F.xxhash64("value"), "value").limit(examples).collect()]
             for side in (F.col("secret"), ~F.col("secret"))]
    return SecretFormats(*sides)


class Scanner:
    """Finds the spans of a text; remembers the scores of tokens seen before."""

    def __init__(self, formats: SecretFormats):
        self.formats, self.scores = formats, {}

    def spans(self, text: str | None) -> list[dict]:
        """All spans by start, then kind; offsets count code points, ends are exclusive."""
        if not text:
            return []
        tokens = list(TOKEN.finditer(text))
        found = [(a, KINDS.index(kind), b, None) for kind, a, b in pattern_spans(text, tokens)]
        if self.formats.credentials:
            for m in outside(tokens, [(a, b) for a, _, b, _ in found]):
                if (score := self._score(m[0])) > self.formats.threshold:
                    found.append((m.start(), KINDS.index(FORMAT), m.end(), score))
        return [{"kind": KINDS[k], "start": a, "end": b, "score": score}
                for a, k, b, score in sorted(found, key=lambda x: x[:3])]

    def _score(self, token: str) -> float:
        if (score := self.scores.get(token)) is None:
            if len(self.scores) > 100_000:
                self.scores.clear()
            score = self.formats.score(token)
            if len(token) < 100:
                self.scores[token] = score
        return score

    def redact(self, text: str | None, mark: str = "[secret]") -> str | None:
        """The text with each span, or run of overlapping spans, replaced by the mark."""
        parts, at = [], 0
        for span in self.spans(text):
            if span["start"] >= at:
                parts += [text[at:span["start"]], mark]
            at = max(at, span["end"])
        return "".join([*parts, text[at:]]) if parts else text


def scan_secrets(documents: DataFrame, formats: SecretFormats, text_column: str = "text",
                 to: str = "secrets") -> DataFrame:
    """Add each text's secrets: kind, start, end, and for learned formats the score.

    Null and empty texts have none. All rows and other columns stay.
    """
    def make():
        scanner = Scanner(formats)
        return lambda texts: [[scanner.spans(t) for t in texts]]

    return add_columns(documents, text_column, {to: SPANS}, make)


def redact_secrets(documents: DataFrame, formats: SecretFormats, text_column: str = "text") -> DataFrame:
    """Replace every secret in the text column by `[secret]`; all rows and columns stay."""
    def make():
        scanner = Scanner(formats)
        return lambda texts: [[scanner.redact(t) for t in texts]]

    cleaned = add_columns(documents, text_column, {"_clean": StringType()}, make)
    return cleaned.withColumn(text_column, F.col("_clean")).drop("_clean")
