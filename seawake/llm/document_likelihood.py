"""Log-likelihood of whole documents under a recurrent and a word-count model.

Word counts come from all training documents.  The recurrent network learns
from all of them too: every task trains a copy on its share, and the copies
are averaged.  Words outside the network's vocabulary get the probability of
their class, shared out by their counts.  Texts are split once, into a table of
token hashes that every later pass reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.llm import recurrent
from seawake.llm.words import column_hashes, parts
from seawake.sources.store import materialize

#: Words whose counts every task holds; counts of the others are joined.
KNOWN_WORDS = 300_000
LEARNING_RATE = 0.02
#: The end of a document counts as a token; no word holds a space.
_END = xxhash.xxh3_64_intdigest(b" ")
_FLUSH = 2_000_000
#: First bits of a hash that lead to its place in the vocabulary.
_FIRST_BITS = 20


def tokenized(docs: DataFrame) -> DataFrame:
    """(doc_id, tokens): the 64-bit hashes of each text's tokens, written once.

    Tokens are the words and one end; a null or empty text is its end alone.
    """
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            words, lengths = column_hashes(batch.column("text"))
            tokens = np.insert(words, np.cumsum(lengths), np.uint64(_END)).tobytes()
            cuts = (8 * np.append(0, np.cumsum(lengths + 1))).tolist()
            yield pa.record_batch({"doc_id": batch.column(0), "tokens": pa.array(
                [tokens[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())})

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return materialize(docs.sparkSession, ids.mapInArrow(split, "doc_id long, tokens binary"), "document-tokens")


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(ids, token hashes, lengths) of consecutive documents, some millions of tokens at a time."""
    ids, held, total = [], [], 0
    for batch in batches:
        for doc_id, tokens in zip(*(column.to_pylist() for column in batch.columns)):
            ids.append(doc_id)
            held.append(np.frombuffer(tokens, np.uint64))
            total += len(held[-1])
            if total >= _FLUSH:
                yield ids, np.concatenate(held), np.array([len(x) for x in held])
                ids, held, total = [], [], 0
    if held:
        yield ids, np.concatenate(held), np.array([len(x) for x in held])


def count_words(tokens: DataFrame) -> DataFrame:
    """(word, n): how often each token hash occurs in all documents."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found, _ in _documents(batches):
            word, n = np.unique(found, return_counts=True)
            yield pa.record_batch({"word": word.view(np.int64), "n": n.astype(np.int64)})

    return tokens.select("doc_id", "tokens").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """The most frequent words, sorted by hash, with counts and ranks."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts, self.ranks = words[order], counts[order], order.astype(np.int32)
        # Hashes are spread evenly, so their first bits tell almost where a word stands.
        self.first = np.searchsorted(self.words, np.arange(1 << _FIRST_BITS, dtype=np.uint64) << np.uint64(64 - _FIRST_BITS)).astype(np.int32)
        self.steps = int(np.diff(self.first, append=len(words)).max())

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ranks, counts) of tokens; -1 and 0 for others."""
        if not len(self.words):
            return np.full(len(tokens), -1, np.int32), np.zeros(len(tokens), np.int64)
        at, last = self.first[tokens >> np.uint64(64 - _FIRST_BITS)], np.int32(len(self.words) - 1)
        np.minimum(at, last, out=at)
        for _ in range(self.steps):
            at += (self.words[at] < tokens) & (at < last)
        same = self.words[at] == tokens
        return np.where(same, self.ranks[at], np.int32(-1)), np.where(same, self.counts[at], 0)


def network_words(ranks: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the network predicts and reads for each token: ranks, or classes and inputs that hashes choose."""
    inner = (ranks >= 0) & (ranks < recurrent.INNER_WORDS)
    by_hash = lambda n: recurrent.INNER_WORDS + (tokens % np.uint64(n)).astype(np.int32)
    return np.where(inner, ranks, by_hash(recurrent.OUTER_CLASSES)), np.where(inner, ranks, by_hash(recurrent.SHARED_INPUTS))


def fit_network(training: DataFrame, vocabulary, start: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The average of networks that each learned from one part of ``training``, by the parts' tokens."""
    sizes = {name: value.size for name, value in start.items()}

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = {name: value.copy() for name, value in start.items()}, 0
        for _, tokens, lengths in _documents(batches):
            recurrent.run(weights, *network_words(vocabulary.value.find(tokens)[0], tokens), lengths, LEARNING_RATE)
            seen += len(tokens)
        if seen:
            flat = np.concatenate([weights[name].ravel() for name in sizes]).astype(np.float64) * seen
            yield pa.record_batch({"weights": [flat.tobytes()], "n": [seen]})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, seen = 0, 0
        for batch in batches:
            for weights, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                flat, seen = flat + np.frombuffer(weights), seen + n
        if seen:
            yield pa.record_batch({"weights": [flat.tobytes()], "n": [seen]})

    kind = "weights binary, n long"
    # Sums of a fixed number of groups reach the driver, however many parts there are.
    parts = training.select("doc_id", "tokens").mapInArrow(learn, kind).repartition(8).mapInArrow(add, kind).collect()
    if not parts:
        return start
    flat = sum(np.frombuffer(p["weights"]) for p in parts) / sum(p["n"] for p in parts)
    cuts = np.cumsum([0, *sizes.values()])
    return {name: flat[a:b].reshape(start[name].shape).astype(np.float32) for name, a, b in zip(sizes, cuts, cuts[1:])}


def outer_masses(counts: DataFrame, words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Each outer class's count plus one for each of its words and one for all new ones.

    ``words`` and ``frequent`` are the vocabulary's hashes and counts, which stay out.
    """
    classes = recurrent.OUTER_CLASSES
    # Hashes are unsigned: a power of two leaves the same remainder for their signed form.
    sums = counts.groupBy(F.pmod("word", F.lit(classes)).alias("kind")).agg(F.sum(F.col("n") + 1).alias("mass")).collect()
    masses = np.ones(classes)
    for row in sums:
        masses[row["kind"]] += row["mass"]
    return masses - np.bincount(words.view(np.uint64) % np.uint64(classes), frequent + 1, minlength=classes)


def word_lists(counted: list[tuple[np.ndarray, np.ndarray]]) -> pa.ListArray:
    """Each document's word hashes and their counts as a list of (word, n)."""
    words, times = (np.concatenate(part).view(np.int64) for part in zip(*counted))
    ends = np.cumsum([0, *(len(word) for word, _ in counted)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(words), pa.array(times)], ["word", "n"]))


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Both tables come from ``tokenized``.  ``base_score`` sums log10((c + 1) / (N + V + 1))
    over the tokens, with c the token's count, N all tokens and V the distinct
    ones in ``training``; ``score`` is the recurrent model's log10 probability.
    Without training documents both are 0.
    """
    spark = docs.sparkSession
    counts = materialize(spark, count_words(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    frequent = top.column("n").to_numpy()
    vocabulary = spark.sparkContext.broadcast(Vocabulary(top.column("word").to_numpy().view(np.uint64), frequent))
    inner = min(len(frequent), recurrent.INNER_WORDS)
    outside = outer_masses(counts, top.column("word").to_numpy()[:inner], frequent[:inner])
    start = recurrent.initial(frequent[:inner], outside)
    network = spark.sparkContext.broadcast(fit_network(training, vocabulary, start) if total else None)
    shares = np.log10(outside)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tokens, lengths in _documents(batches):
            ranks, count = vocabulary.value.find(tokens)
            logs = np.log10(count + 1.0)
            del count
            words, read = network_words(ranks, tokens)
            log_p = np.zeros(len(tokens))
            if network.value is not None:
                log_p = recurrent.run(network.value, words, read, lengths).astype(np.float64) / np.log(10)
            outer = words >= recurrent.INNER_WORDS
            log_p[outer] += logs[outer] - shares[words[outer] - recurrent.INNER_WORDS]
            first = np.cumsum(lengths) - lengths
            others = [np.unique(tokens[a:a + n][ranks[a:a + n] < 0], return_counts=True) for a, n in zip(first, lengths)]
            for a in range(0, len(ids), 500):
                part = slice(a, a + 500)
                yield pa.record_batch({
                    "doc_id": pa.array(ids[part], pa.int64()), "n_tokens": lengths[part].astype(np.int64),
                    "known": np.add.reduceat((ranks >= 0).astype(np.int64), first)[part],
                    "base": np.add.reduceat(logs, first)[part], "model": np.add.reduceat(log_p, first)[part],
                    "rare": word_lists(others[part])})

    scored = materialize(spark, docs.select("doc_id", "tokens").mapInArrow(
        score, "doc_id long, n_tokens long, known long, base double, model double, rare array<struct<word:long,n:long>>"),
        "document-scores")
    # Words too rare for the vocabulary meet their counts in a join.
    met = (scored.select("doc_id", F.inline("rare")).withColumnRenamed("n", "times").join(counts, "word")
           .groupBy("doc_id").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("logs")))
    logs, more = F.coalesce("logs", F.lit(0.0)), F.coalesce("more", F.lit(0))
    return scored.join(met, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("known") + more).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("model") + logs).alias("score"))
