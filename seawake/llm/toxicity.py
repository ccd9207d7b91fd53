"""Toxicity scores from class-conditional Kneser-Ney models.

Two models of letter sequences inside words, one fitted on toxic and one on
ordinary documents, give every word a log-likelihood ratio.  Both back off to
the same continuation counts, pooled over the classes, so an expression that
is rare in either class scores near zero instead of favouring the smaller
class; what is left below ``NOISE`` counts as zero.  A document's evidence is
its ratio per word, and a logistic curve fitted on documents the models have
not seen turns that into a probability.

The fit uses a bounded sample of the labelled documents; every document's
whole text is scored.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.llm.words import split_words

ORDER = 5
DISCOUNT = 0.75
#: Log-likelihood ratio that a word reaches by chance, taken off every word's ratio.
NOISE = 4.0
#: Words added to every length, so that one word alone does not decide a short text.
EXTRA_WORDS = 20


class WordRatios(dict):
    """Word -> log P(word | toxic) - log P(word | ordinary) beyond chance, remembering words."""

    def __init__(self, seen: dict[str, float], unseen: dict[str, float], order: int):
        super().__init__()
        self.seen, self.unseen, self.order = seen, unseen, order

    def __missing__(self, word: bytes) -> float:
        total = 0.0
        for gram in _grams(word, self.order):
            ratio = self.seen.get(gram)
            total += self.unseen.get(gram[:-1], 0.0) if ratio is None else ratio
        beyond = math.copysign(max(0.0, abs(total) - NOISE), total)
        self[word] = beyond
        return beyond


def _grams(word: bytes, order: int) -> list[str]:
    """The word's letters, each with up to ``order - 1`` letters before it."""
    text = "\x02" + word.decode("utf-8", "replace") + "\x03"
    return [text[max(0, i - order + 1):i + 1] for i in range(1, len(text))]


def fit_ratios(toxic: Counter, ordinary: Counter, order: int = ORDER,
               discount: float = DISCOUNT) -> tuple[dict[str, float], dict[str, float]]:
    """Log ratios of the letters seen after a context, and of all others, by context.

    P(letter | context) interpolates the class's discounted counts with
    continuation probabilities shared by both classes.
    """
    grams: list[Counter] = []
    for words in (toxic, ordinary):
        counts: Counter = Counter()
        for word, n in words.items():
            for gram in _grams(word, order):
                counts[gram] += n
        grams.append(counts)
    kinds = grams[0].keys() | grams[1].keys()
    shorter: dict[str, set] = defaultdict(set)     # gram without its first letter -> contexts
    for gram in kinds:
        shorter[gram[1:]].add(gram[0])
    after: Counter = Counter()
    for gram, contexts in shorter.items():
        after[gram[:-1]] += len(contexts)
    letters = len({gram[-1] for gram in kinds}) + 1

    def shared(gram: str) -> float:
        return (len(shorter[gram[1:]]) + 1.0 / letters) / (after[gram[1:-1]] + 1.0)

    totals, kept = [], []
    for counts in grams:
        total: Counter = Counter()
        follow: Counter = Counter()
        for gram, n in counts.items():
            total[gram[:-1]] += n
            follow[gram[:-1]] += 1
        totals.append(total)
        kept.append({c: discount * follow[c] / total[c] for c in total})

    def probability(k: int, gram: str) -> float:
        context = gram[:-1]
        if context not in kept[k]:
            return shared(gram)
        own = max(grams[k][gram] - discount, 0.0) / totals[k][context]
        return own + kept[k][context] * shared(gram)

    seen = {g: math.log(probability(0, g) / probability(1, g)) for g in kinds}
    unseen = {c: math.log(kept[0].get(c, 1.0) / kept[1].get(c, 1.0)) for c in {g[:-1] for g in kinds}}
    return seen, unseen


def evidence(text: bytes | None, ratios: WordRatios) -> float:
    """Log-likelihood ratio per word; 0 without words."""
    words = split_words(text)
    return sum(map(ratios.__getitem__, words)) / (len(words) + EXTRA_WORDS)


def fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton steps with a light ridge."""
    if len(np.unique(y)) < 2:
        return 1.0, -2.0
    scale = float(np.std(x)) or 1.0
    design = np.stack([x / scale, np.ones(len(x))], axis=1)
    beta = np.zeros(2)
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - 1e-2 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, gradient), -5, 5)
    return float(beta[0] / scale), float(beta[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, max_words: int) -> DataFrame:
    """Up to ``per_class`` labelled documents of each class, in an order fixed by their ids."""
    known = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").alias("_toxic"))
    text = docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    picked = None
    for kind in (0, 1):
        ids = known.filter(F.col("_toxic") == kind).orderBy(F.xxhash64("_id"), "_id").limit(per_class)
        picked = ids if picked is None else picked.unionByName(ids)
    return (text.join(F.broadcast(picked), "_id")
            .filter(F.size(F.split("_text", r"[\x20\x09-\x0D]+")) <= max_words))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 4000,
        max_words: int = 2000) -> tuple[dict, dict, float, float]:
    """Word ratios and the curve, from at most ``2 * per_class`` documents of ``max_words`` words.

    The bound also bounds what reaches the driver.  Four fifths of the sample
    fit the models and one fifth fits the curve.
    """
    rows = labelled_sample(docs, labels, per_class, max_words).select("_id", "_toxic", "_text").toArrow()
    counts = (Counter(), Counter())
    held: list[tuple[bytes, int]] = []
    order = np.argsort(rows.column("_id").to_numpy())
    body, toxic = texts_of(rows), rows.column("_toxic").to_pylist()
    for n, i in enumerate(order.tolist()):
        if n % 5 == 4:
            held.append((body[i], toxic[i]))
        else:
            counts[0 if toxic[i] else 1].update(split_words(body[i]))
    seen, unseen = fit_ratios(*counts)
    ratios = WordRatios(seen, unseen, ORDER)
    x = np.array([evidence(t, ratios) for t, _ in held])
    y = np.array([float(k) for _, k in held])
    return seen, unseen, *fit_curve(x, y)


def texts_of(table: pa.Table) -> list[bytes | None]:
    return table.column("_text").cast(pa.binary()).to_pylist()


def toxicity_scorer(docs: DataFrame, labels: DataFrame, per_class: int = 4000):
    """A column function from texts to the probability that they are toxic, fitted on ``docs`` and ``labels``.

    ``docs`` holds ``doc_id`` and ``text``, ``labels`` holds ``doc_id`` and
    ``toxic``; rows with a null in one of the latter are not used.  Null and
    empty texts carry no evidence and get the curve's value at zero.  Without
    labelled rows of both classes every text gets a low score.
    """
    seen, unseen, slope, intercept = fit(docs, labels, per_class)
    model = docs.sparkSession.sparkContext.broadcast((seen, unseen))

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ratios = WordRatios(*model.value, ORDER)
        for batch in batches:
            if len(ratios) > 400_000:
                ratios.clear()
            z = slope * np.array([evidence(t, ratios) for t in batch.cast(pa.binary()).to_pylist()], float) + intercept
            yield pa.array(1.0 / (1.0 + np.exp(-np.clip(z, -500, 500))))

    return toxicity
