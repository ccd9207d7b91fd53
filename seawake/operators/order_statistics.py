"""Exact quantiles of columns with any number of distinct values.

Approximate percentiles bracket each wanted rank, counts tell how many values
lie below, and the bracket narrows until it closes on the value.  Tasks hold
only fixed-size sketches and counters, and a round narrows a bracket a
thousandfold or more, so a few passes do for any table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class _Search:
    """A rank sought among the values of a column, strictly between ``low`` and ``high``."""

    column: str
    rank: int
    part: float
    below: int
    above: int
    low: float | None = None
    high: float | None = None
    value: float | None = None
    up_to: int = 0

    def inside(self):
        x = F.col(self.column)
        bounds = [x > self.low] if self.low is not None else []
        bounds += [x < self.high] if self.high is not None else []
        for b in bounds:
            x = F.when(b, x)
        return x.cast("double")

    def shares(self, accuracy: int) -> list[float]:
        size = self.above - self.below
        middle = (self.rank - self.below + 0.5) / size
        return [min(max(middle + d, 0.0), 1.0) for d in (-2 / accuracy, 0.0, 2 / accuracy)]

    def learn(self, guess: float, less: int, up_to: int) -> None:
        if less <= self.rank < up_to:
            self.value, self.up_to = guess, up_to
        elif up_to <= self.rank:
            if up_to > self.below:
                self.low, self.below = guess, up_to
        elif less < self.above:
            self.high, self.above = guess, less


def exact_quantiles(df: DataFrame, cols, probs, accuracy: int = 10_000) -> dict[str, list[float | None]]:
    """Quantiles of each column's known values, interpolated between neighbours; None without values.

    The p-quantile of n sorted values lies at position 1 + p(n - 1).  ``df`` is read
    several times, so it should be a stored table.
    """
    cols, probs = list(cols), list(probs)
    sizes = df.agg(*[F.count(c).alias(c) for c in cols]).first()
    searches = {}
    for c in cols:
        for p in probs:
            if sizes[c]:
                at = p * (sizes[c] - 1)
                searches[c, p] = _Search(c, math.floor(at), at - math.floor(at), 0, sizes[c])
    while still := [s for s in searches.values() if s.value is None]:
        guesses = df.agg(*[F.percentile_approx(s.inside(), F.array(*[F.lit(v) for v in s.shares(accuracy)]), accuracy)
                           .alias(f"g{i}") for i, s in enumerate(still)]).first()
        tried = [(s, g) for i, s in enumerate(still) for g in sorted(set(guesses[i]))]
        counts = df.agg(*[a for s, g in tried for a in (F.count_if(F.col(s.column) < g), F.count_if(F.col(s.column) <= g))]).first()
        for i, (s, g) in enumerate(tried):
            if s.value is None:
                s.learn(g, counts[2 * i], counts[2 * i + 1])
    between = [s for s in searches.values() if s.part > 0 and s.rank + 1 >= s.up_to]
    following = df.agg(*[F.min(F.when(F.col(s.column) > s.value, F.col(s.column))) for s in between]).first() if between else []
    ends = {id(s): float(v) for s, v in zip(between, following)}

    def quantile(s: _Search | None) -> float | None:
        return None if s is None else float(s.value + s.part * (ends.get(id(s), s.value) - s.value))

    return {c: [quantile(searches.get((c, p))) for p in probs] for c in cols}
