"""Packing token streams into full sequences at a controlled mixture.

Every source is a queue of documents.  Windows are filled in rounds: each
round adds a source's quantum to its credit, sends whole lumps of tokens from
its queue and carries the rest over.  What a source has sent after r rounds is
therefore ``r * quantum``, rounded to lumps, whatever task computes it, so the
deficits carry over windows and partitions without passing anything along,
and every document finds its windows by arithmetic on running totals.  Lumps
keep the documents of small sources from being cut into single tokens.

Windows follow each other without gaps and are cut into sequences, so all
sequences are full except the last.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seawake.llm.words import pieces
from seawake.operators.running import running_total
from seawake.session import work_dir

SEQUENCE_TOKENS = 1024
WINDOW_SEQUENCES = 64
#: A sequence has the length of so many lumps.
SEQUENCE_LUMPS = 4
#: Ids are widened and cut for documents of about so many tokens at once.
_BATCH_TOKENS = 4_000_000
END_ID = 0
#: White space and the characters after it, up to the next white space.  A byte-level vocabulary
#: never joins characters over such a cut, so each piece can be encoded alone.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
_LINES = re.compile(f"[^{_SPACES}]+(\\n\\n?[^{_SPACES}]+)+")


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceIds(dict):
    """Piece of text -> token ids of ``before`` and the piece, as bytes; remembers pieces."""

    def __init__(self, tokenizer, code: str, before: str = " ", remembered: int = 800_000):
        super().__init__()
        self.tokenizer, self.code, self.before, self.remembered = tokenizer, code, before, remembered
        self.letters = _byte_letters()
        self.bare = PieceIds(tokenizer, code, "", remembered // 4) if before else self

    def stored(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def encode(self, text: str) -> bytes:
        return self.stored(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha():
            # One word of letters is one unit of the vocabulary's model.
            word = (self.before + piece).encode().decode("latin-1").translate(self.letters)
            value = self.stored([t.id for t in self.tokenizer.model.tokenize(word)])
        elif piece[-1:] in (".", ",") and piece[:-1].isalpha():
            value = self[piece[:-1]] + self.bare[piece[-1]]
        elif "\n" in piece and _LINES.fullmatch(piece):
            # Up to two line feeds inside a piece are encoded one by one.
            first, *lines = piece.split("\n")
            value = self[first] + b"".join(self.bare["\n"] + (self.bare[x] if x else b"") for x in lines)
        else:
            value = self.encode(self.before + piece)
        self[piece] = value
        return value

    def of(self, text: str) -> bytes:
        """The token ids of a whole text."""
        for known in (self, self.bare):
            if len(known) > known.remembered:
                known.clear()
        if "  " in text:      # a run of spaces is encoded as one
            return b"".join(self[p[1:]] if p[0] == " " else self.encode(p) for p in _PIECE.findall(text))
        first, *rest = text.split(" ")
        return self.bare[first] + b"".join(map(self.__getitem__, rest))


def cuts_at_spaces(model: str) -> bool:
    """Whether a tokenizer file describes a byte-level vocabulary whose pieces can be encoded alone."""
    described = json.loads(model)
    split = described.get("pre_tokenizer") or {}
    return (described.get("normalizer") is None and described["model"].get("type") == "BPE"
            and split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space") and split.get("use_regex", True))


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, source, doc_tokens, ids): each text's token ids with ``end_id`` after them.

    ``ids`` are little-endian, of 2 bytes if the vocabulary allows it, else 4.
    The file is read once and sent to the tasks.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    code = "H" if Tokenizer.from_str(model.value).get_vocab_size() <= 1 << 16 else "I"
    by_piece = cuts_at_spaces(model.value)
    out = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = PieceIds(Tokenizer.from_str(model.value), code)
        encode_text = known.of if by_piece else known.encode
        end = known.stored([end_id])

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                    ids = encode_text(text or "") + end
                    yield doc_id, source, len(ids) // len(end), ids
        yield from pieces(rows(), out, 500)

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(
        encode, "doc_id long, source string, doc_tokens long, ids binary")


def place(counted: DataFrame, shares: dict[str, float] | None = None,
          sequence_tokens: int = SEQUENCE_TOKENS, window_sequences: int = WINDOW_SEQUENCES) -> DataFrame:
    """(doc_id, start, length, window, sequence_id, offset): where each piece of a document goes.

    ``counted`` holds doc_id, source and doc_tokens.  Windows take each source
    by ``shares``, or by its part of all tokens; a source without a share gets
    the smallest one given.  When a queue is empty, the others keep their ratio.
    """
    window_tokens = sequence_tokens * window_sequences
    totals = counted.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    if shares:
        given = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
        share = F.coalesce(given[F.coalesce("source", F.lit(""))], F.lit(min(shares.values())))
    else:
        share = F.col("tokens") / F.sum("tokens").over(Window.partitionBy())
    queues = totals.select(F.col("source").alias("_source"), (share * window_tokens).alias("quantum"),
                           F.row_number().over(Window.orderBy("source")).cast("long").alias("queue"))
    queued = (counted.join(queues, counted["source"].eqNullSafe(queues["_source"]))
              .select("doc_id", "doc_tokens", "queue", "quantum"))
    streamed = running_total(queued, ["queue"], "doc_tokens", "doc_id", "begin")
    lump = max(1, sequence_tokens // SEQUENCE_LUMPS)
    sent = lambda r: F.floor(r * F.col("quantum") / lump + 0.5) * lump
    end = F.col("begin") + F.col("doc_tokens")
    # A lump leaves when half of it is due; neighbours make up for rounding.
    due = lambda n: F.floor((n + 0.5) * lump / F.col("quantum"))
    lumps = F.sequence(F.floor(F.col("begin") / lump), F.floor((end - 1) / lump))
    rounds = F.array_distinct(F.flatten(F.transform(lumps, lambda n: F.sequence(F.greatest(due(n) - 1, F.lit(0).cast("long")), due(n) + 1))))
    shown = (streamed.withColumn("window", F.explode(rounds))
             .withColumn("low", F.greatest("begin", sent(F.col("window"))))
             .withColumn("high", F.least(end, sent(F.col("window") + 1))).filter("high > low")
             .select("doc_id", "queue", "window", (F.col("low") - F.col("begin")).alias("start"),
                     (F.col("high") - F.col("low")).alias("length")))
    # Windows are numbered without gaps in long runs, so their positions add up in two steps.
    filled = (shown.groupBy("window").agg(F.sum("length").alias("n"))
              .withColumn("run", F.floor(F.col("window") / 4096)))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = filled.groupBy("run").agg(F.sum("n").alias("n")).select("run", before(Window.orderBy("run")).alias("base"))
    bases = (filled.join(runs, "run")
             .select("window", (F.col("base") + before(Window.partitionBy("run").orderBy("window"))).alias("base")))
    inside = Window.partitionBy("window").orderBy("queue", "doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    laid = (shown.join(bases, "window")
            .withColumn("at", F.col("base") + F.coalesce(F.sum("length").over(inside), F.lit(0))))
    first, size = F.col("at"), F.lit(sequence_tokens)
    last = first + F.col("length") - 1
    cut = (laid.withColumn("sequence_id", F.explode(F.sequence(F.floor(first / size), F.floor(last / size))))
           .withColumn("low", F.greatest(first, F.col("sequence_id") * size))
           .withColumn("high", F.least(last + 1, (F.col("sequence_id") + 1) * size)))
    return cut.select("doc_id", (F.col("start") + F.col("low") - first).alias("start"),
                      (F.col("high") - F.col("low")).alias("length"), "window", "sequence_id",
                      (F.col("low") - F.col("sequence_id") * size).alias("offset"))


def pack(docs: DataFrame, tokenizer_file: str, shares: dict[str, float] | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS, window_sequences: int = WINDOW_SEQUENCES) -> DataFrame:
    """Packed pieces: doc_id, start, length, doc_tokens, window, sequence_id, offset and ids.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers.  Every
    row of ``docs`` (doc_id unique and not null, text, source) is packed; a null
    or empty text is its end id alone.  Every token lies in exactly one piece.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "packing-tokens")
    tokens = tokenize(docs, tokenizer_file)
    tokens.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(tokens.schema).parquet(path)
    placed = place(stored.select("doc_id", "source", "doc_tokens"), shares, sequence_tokens, window_sequences)
    spots = placed.groupBy("doc_id").agg(F.array_sort(F.collect_list(
        F.struct("start", "length", "window", "sequence_id", "offset"))).alias("spots"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = np.cumsum(batch.column("doc_tokens").to_numpy()) // _BATCH_TOKENS
            first = np.flatnonzero(np.diff(group, prepend=-1))
            for a, b in zip(first, [*first[1:], len(batch)]):
                yield cut_pieces(batch.slice(a, b - a))

    return (stored.select("doc_id", "doc_tokens", "ids").join(spots, "doc_id").mapInArrow(
        cut, "doc_id long, doc_tokens long, start long, length long, window long, sequence_id long, offset long, ids binary"))


def cut_pieces(docs: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each of the documents' ``spots``, which cover ``ids`` in order and without gaps."""
    tokens, spots = docs.column("doc_tokens").to_numpy(), docs.column("spots")
    ids = b"".join(docs.column("ids").to_pylist())
    wide = np.frombuffer(ids, f"<u{len(ids) // int(tokens.sum())}").astype("<u4")
    places = spots.flatten()
    fields = {name: places.field(name) for name in ("start", "length", "window", "sequence_id", "offset")}
    ends = np.cumsum(np.append(0, fields["length"].to_numpy()) * 4).astype(np.int32)
    cut = pa.Array.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(ends), pa.py_buffer(wide)])
    doc = np.repeat(np.arange(len(docs)), spots.value_lengths().to_numpy())
    return pa.record_batch({"doc_id": docs.column("doc_id").take(pa.array(doc)), "doc_tokens": tokens[doc], **fields, "ids": cut})
