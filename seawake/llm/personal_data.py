"""Personal data in texts: fixed patterns, and a random field over word shapes.

The patterns find well-formed e-mail addresses, network addresses, card and
phone numbers.  A linear-chain conditional random field, trained on a small
labelled table, also finds those that the patterns miss.  It reads runs of
words that hold a digit or an @ sign: a word of other characters only is never
part of personal data, so every chain splits there without loss.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.llm.words import pieces

KINDS = ("email", "ip", "card", "phone")
_PATTERNS = (
    (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), "@"),
    (re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"), "."),
    (re.compile(r"[0-9](?:[\x20-]?[0-9])+"), ""),
    (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), "+"),
)
_MARKED = re.compile(r"[0-9@]")
_BUCKETS = 4096
_LABELS = len(KINDS) + 1      # 0 stands for other words
_TRIM = "\"'()[]{}<>,;:.!?*|"


def _luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _valid(kind: int, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return (kind == 0 or kind == 1 and all(len(p) < 4 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in match.split(".")))
            or kind == 2 and 13 <= len(digits) <= 19 and _luhn(digits) or kind == 3 and 9 <= len(digits) <= 15)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of well-formed personal data, sorted; matches that fail are not tried again."""
    return [(kind, m.start(), m.end()) for kind, (pattern, sign) in enumerate(_PATTERNS) if sign in text
            for m in pattern.finditer(text) if _valid(kind, m[0])]


def marked_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an @ sign, as (start, end) of each word."""
    runs: list[list[tuple[int, int]]] = []
    done = 0
    for m in _MARKED.finditer(text):
        if m.start() < done:
            continue
        start, end = m.start(), m.end()
        while start > done and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        if runs and text[done:start].isspace():
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
        done = end
    return runs


def shape_features(word: str) -> list[int]:
    """Hashed features of a word's shape: digits as 9, letters as a or A, runs of letters as one."""
    shape = re.sub("[0-9]", "9", re.sub(r"[^\W\d_A-Z]+", "a", re.sub("[A-Z]+", "A", word)))[:80]
    short = re.sub("9+", "9", shape)
    core = shape.strip(_TRIM)
    found = ("whole " + shape, "short " + short, "core " + core, f"digits {min(20, shape.count('9'))}",
             f"dots {min(5, core.count('.'))}", f"at {'@' in word}", "first " + shape[:1])
    return [zlib.crc32(f.encode()) % _BUCKETS for f in found]


class Chain:
    """Feature and transition weights of the random field."""

    def __init__(self, features: np.ndarray, moves: np.ndarray):
        self.features, self.moves = features, moves

    def scores(self, runs: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        """Label scores of all words, padded to the longest run, and the runs' lengths."""
        lengths = np.array([len(r) for r in runs])
        out = np.zeros((len(runs), int(lengths.max()), _LABELS))
        flat = np.array([f for r in runs for f in r])
        out[np.repeat(np.arange(len(runs)), lengths),
            np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = self.features[flat].sum(axis=1)
        return out, lengths

    def decode(self, runs: list[list[list[int]]]) -> list[np.ndarray]:
        """The best labels of every run, many runs at a time."""
        labels: list[np.ndarray] = [np.zeros(0, int)] * len(runs)
        order = np.argsort([len(r) for r in runs], kind="stable")
        for part in np.array_split(order, max(1, len(order) // 256)):
            if not len(part):
                continue
            scores, lengths = self.scores([runs[i] for i in part])
            best, back = scores[:, 0] + self.moves[0], []
            for t in range(1, scores.shape[1]):
                step = best[:, :, None] + self.moves[None]
                back.append(step.argmax(axis=1))
                best = np.where((t < lengths)[:, None], step.max(axis=1) + scores[:, t], best)
            for row, i in enumerate(part):
                path = [int((best[row] + self.moves[:, 0]).argmax())]
                for t in range(lengths[row] - 1, 0, -1):
                    path.append(int(back[t - 1][row, path[-1]]))
                labels[i] = np.array(path[::-1])
        return labels


def train(runs: list[list[list[int]]], labels: list[list[int]], steps: int = 150, rate: float = 0.1) -> Chain:
    """Fits the field to labelled runs by gradient ascent on their penalised likelihood."""
    chain = Chain(np.zeros((_BUCKETS, _LABELS)), np.zeros((_LABELS, _LABELS)))
    if not runs:
        chain.moves[:, 1:] = -5.0
        return chain
    _, lengths = chain.scores(runs)
    n, longest = len(runs), int(lengths.max())
    flat = np.array([f for r in runs for f in r])
    row = np.repeat(np.arange(n), lengths)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    truth = np.zeros((n, longest, _LABELS))
    truth[row, at, [x for ls in labels for x in ls]] = 1
    sums = [(np.zeros_like(w), np.zeros_like(w)) for w in (chain.features, chain.moves)]
    for step in range(1, steps + 1):
        expected, moves = _expectations(chain, runs, lengths, truth)
        error = (truth - expected)[row, at]
        grads = [np.zeros_like(chain.features), moves]
        for f in range(flat.shape[1]):
            np.add.at(grads[0], flat[:, f], error)
        for weights, grad, (mean, square) in zip((chain.features, chain.moves), grads, sums):
            grad = grad / n - 1e-4 * weights
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad ** 2 - square)
            weights += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return chain


def _expectations(chain: Chain, runs: list, lengths: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and observed less expected transitions."""
    scores, _ = chain.scores(runs)
    n, longest = scores.shape[:2]
    total = lambda x, axis: np.log(np.exp(x - x.max(axis=axis, keepdims=True)).sum(axis=axis)) + x.max(axis=axis)
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0] + chain.moves[0]
    for t in range(1, longest):
        ahead[:, t] = total(ahead[:, t - 1, :, None] + chain.moves[None], 1) + scores[:, t]
    last = lengths - 1
    for t in range(longest - 1, -1, -1):
        ends = np.broadcast_to(chain.moves[:, 0], (n, _LABELS))
        if t + 1 < longest:
            inner = total(chain.moves[None] + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
            behind[:, t] = np.where((t >= last)[:, None], ends, inner)
        else:
            behind[:, t] = ends
    norm = total(ahead[np.arange(n), last] + chain.moves[:, 0], 1)
    real = (np.arange(longest)[None] < lengths[:, None])[:, :, None]
    expected = np.where(real, np.exp(np.minimum(0, ahead + behind - norm[:, None, None])), 0)
    moves = np.zeros_like(chain.moves)
    moves[0] += (truth[:, 0] - expected[:, 0]).sum(axis=0)
    moves[:, 0] += (truth - expected)[np.arange(n), last].sum(axis=0)
    for t in range(1, longest):
        pair = ahead[:, t - 1, :, None] + chain.moves[None] + (scores[:, t] + behind[:, t])[:, None] - norm[:, None, None]
        inside = (t < lengths)[:, None, None]
        moves += (truth[:, t - 1, :, None] * truth[:, t, None]).sum(axis=0)
        moves -= np.where(inside, np.exp(np.minimum(0, pair)), 0).sum(axis=0)
    return expected, moves


def label_runs(text: str, spans: list[tuple[int, int, int]]) -> tuple[list[list[list[int]]], list[list[int]]]:
    """Features and labels of a text's runs; a word takes the kind of a span that it overlaps."""
    runs = marked_runs(text)
    features = [[shape_features(text[s:e]) for s, e in run] for run in runs]
    labels = [[next((k + 1 for k, a, b in spans if a < e and s < b), 0) for s, e in run] for run in runs]
    return features, labels


def labelled_texts(docs: DataFrame, texts: int = 1500, longest: int = 20_000) -> DataFrame:
    """(text, spans): a small table of up to ``texts`` texts with digits, labelled by the patterns."""
    @F.udf("array<struct<kind:int,start:int,end:int>>")
    def label(text: str):
        return pattern_spans(text)

    return (docs.filter(F.col("text").rlike("[0-9@]") & (F.length("text") <= longest))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts).select("text", label("text").alias("spans")))


def find_personal_data(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for every row of ``docs``: arrays of (kind, start, end), sorted.

    ``base`` holds what the patterns find; ``spans`` adds what only the random
    field finds.  Offsets count code points.  ``labelled`` holds text and spans
    of the same form; it is collected, so keep it small.  Null and empty texts
    have no spans.
    """
    runs, labels = [], []
    for row in labelled.collect():
        more = label_runs(row["text"], [tuple(s) for s in row["spans"]])
        runs += [r[:40] for r in more[0]]
        labels += [r[:40] for r in more[1]]
    chain = docs.sparkSession.sparkContext.broadcast(train(runs, labels))
    span = pa.list_(pa.struct([("kind", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))
    out = pa.schema([("doc_id", pa.int64()), ("base", span), ("spans", span)])
    named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features: dict[str, list[int]] = {}

        def of(word: str) -> list[int]:
            if word not in features:
                if len(features) > 200_000:
                    features.clear()
                features[word] = shape_features(word)
            return features[word]

        def rows() -> Iterator[tuple]:
            for batch in batches:
                texts = [t or "" for t in batch.column(1).to_pylist()]
                runs = [marked_runs(t) for t in texts]
                labels = iter(chain.value.decode([[of(t[s:e]) for s, e in run] for t, own in zip(texts, runs) for run in own]))
                for doc_id, text, own in zip(batch.column(0).to_pylist(), texts, runs):
                    base = pattern_spans(text)
                    more = [s for run in own for s in added_spans(text, run, next(labels), base)]
                    yield doc_id, named(base), named(sorted(base + more))
        yield from pieces(rows(), out)

    kind = "array<struct<kind:long,start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, base {kind}, spans {kind}")


def added_spans(text: str, run: list[tuple[int, int]], labels: np.ndarray,
                base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Neighbouring words of one label as a span each, without marks around it, unless a pattern's span is there."""
    out = []
    first = 0
    for i in range(1, len(run) + 1):
        if i < len(run) and labels[i] == labels[first]:
            continue
        start, end = run[first][0], run[i - 1][1]
        kind = int(labels[first]) - 1
        first = i
        while start < end and text[start] in _TRIM:
            start += 1
        while start < end and text[end - 1] in _TRIM:
            end -= 1
        if kind >= 0 and start < end and not any(a < end and start < b for _, a, b in base):
            out.append((kind, start, end))
    return out
