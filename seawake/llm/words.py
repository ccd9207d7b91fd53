"""Words, word hashes and word shingles of whole texts, for use inside tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words; ``bytes.split`` cuts at exactly the six ASCII spaces."""
    return text.lower().split() if text else []


def texts(batch: pa.RecordBatch, name: str = "text", at_once: int = 256) -> Iterator[bytes | None]:
    """A text column as UTF-8 bytes, without decoding it; only ``at_once`` texts are copied out of the batch at a time."""
    column = batch.column(batch.schema.get_field_index(name))
    for start in range(0, len(column), at_once):
        yield from column.slice(start, at_once).cast(pa.binary()).to_pylist()


class WordHashes(dict):
    """Word -> 64-bit hash, remembering words between documents."""

    def __init__(self, remembered: int = 400_000):
        super().__init__()
        self.remembered = remembered

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.remembered:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def parts(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def column_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a text column, one text after the other, and each text's number of words."""
    found = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(column, "")))
    coded = found.flatten().dictionary_encode()
    words = coded.dictionary.cast(pa.binary())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64, len(words))
    places = coded.indices.to_numpy()
    # White space at either end of a text leaves an empty word there.
    real = (pc.binary_length(words).to_numpy() > 0)[places]
    ends = np.append(0, np.cumsum(real))[found.offsets.to_numpy() - found.offsets[0].as_py()]
    return hashes[places[real]], np.diff(ends)


def shingle_hashes(word_hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Hash of every run of ``size`` words in text order; a shorter text is one shingle."""
    if len(word_hashes) == 0:
        return word_hashes
    size = min(size, len(word_hashes))
    out = np.full(len(word_hashes) - size + 1, size, np.uint64)
    for j in range(size):
        out = (out ^ (out >> _SHIFT)) * _MULTIPLIER + word_hashes[j:len(word_hashes) - size + 1 + j]
    out = (out ^ (out >> _SHIFT)) * _MULTIPLIER
    return out ^ (out >> _SHIFT)


def pieces(rows: Iterable[tuple], schema: pa.Schema, every: int = 2000) -> Iterator[pa.RecordBatch]:
    """Row tuples as record batches of at most ``every`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == every:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)],
                           schema=schema)
