"""Vectorised work on whole Arrow text columns inside a task.

A text column is one buffer of UTF-8 bytes with row offsets. The functions here cut
that buffer into words or encodable pieces with array arithmetic, so no Python object
is made per word, only per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Space and the control characters tab to carriage return.
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32

SLICE_BYTES = 2 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    codes: np.ndarray     # per word: its index in ``distinct``
    distinct: pa.Array    # the distinct words
    bounds: np.ndarray    # row i has the words bounds[i] to bounds[i + 1]


def slices(batch: pa.RecordBatch, text_col: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text, at least one row each."""
    _, offsets = text_buffer(batch.column(text_col))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()  # idle workers then hold little


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and row offsets (from 0); null rows are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data_buffer is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Strings that lie one after the other in ``data``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)))


def row_starts(offsets: np.ndarray) -> np.ndarray:
    """First bytes of the rows that have any."""
    return offsets[:-1][offsets[1:] > offsets[:-1]]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; words end at ASCII white space and with their row."""
    solid = ~WHITESPACE[data]
    first_bytes = row_starts(offsets)
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    starts[first_bytes] = solid[first_bytes]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    ends[first_bytes[1:] - 1] = solid[first_bytes[1:] - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def split_words(texts: pa.Array) -> Words:
    """Cut every text at ASCII white space, with A-Z in lower case."""
    data, offsets = text_buffer(texts)
    data = LOWER_ASCII[data]
    starts, ends = word_spans(data, offsets)
    packed = np.concatenate([[0], np.cumsum(ends - starts)])
    coded = strings(data[~WHITESPACE[data]], packed).dictionary_encode()
    return Words(coded.indices.to_numpy(), coded.dictionary, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; distinct inputs stay distinct."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash per word of the column."""
    distinct = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.distinct.to_pylist()),
                           np.uint64, len(words.distinct))
    return distinct[words.codes]


# A random number per byte value; white space counts nothing.
BYTE_NUMBERS = np.where(WHITESPACE, 0, np.random.default_rng(0).integers(1, 1 << 63, 256)).astype(np.uint64)
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


HASHED_BYTES = 1 << 17


def span_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word that starts at ``starts``, without looking for equal words.

    A word's hash is the sum of its bytes' numbers times powers of a multiplier. The powers
    run on through a block of words and are taken back to each word's start.
    """
    out = np.zeros(len(starts), np.uint64)
    if not len(starts):
        return out
    first = np.unique(np.searchsorted(starts, np.arange(0, starts[-1] + 1, HASHED_BYTES)))
    after = np.append(first[1:], len(starts))
    begin = starts[first]
    end = np.append(begin[1:], len(data))
    powers, back = (np.cumprod(np.full((end - begin).max(), m)) for m in (MULTIPLIER, INVERSE))
    for i, j, a, b in zip(first, after, begin, end, strict=True):
        at = starts[i:j] - a
        out[i:j] = np.add.reduceat(BYTE_NUMBERS[data[a:b]] * powers[:b - a], at) * back[at]
    return mix(out)


def chain(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hash of each run of ``size`` neighbouring word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * MULTIPLIER + hashes[k:n + k]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its ``size``-word shingles.

    A row with fewer words has one shingle, the whole sequence; one without words none.
    """
    words = split_words(texts)
    hashes = word_hashes(words)
    runs = chain(hashes, size)
    out = []
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        count = int(end - start)
        if count >= size:
            out.append(np.unique(runs[start:end - size + 1]))
        elif count:
            out.append(chain(np.append(hashes[start:end], np.uint64(count)), count + 1))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate values[starts[i] : starts[i] + lengths[i]] over all i."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]
