"""Exact tokenizer ids for whole text columns, encoding each distinct piece once.

Neither kind of tokenizer supported here (byte-level BPE and word-end BPE) merges
across the place where white space follows a visible character, so a text's ids are
the ids of its pieces cut there. The distinct pieces are encoded, many to a call, and
their ids gathered: the same ids as encoding every text, in a fraction of the time.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plinth.llm.textarrays import WHITESPACE, ragged_take, row_starts, strings, text_buffer

# Pieces whose ids a worker keeps for later rows; more are encoded again when met.
KNOWN_PIECES = 400_000
PIECES_PER_CALL = 200
# One word, perhaps with one punctuation mark: as many tokens end a word as are listed here.
ONE_WORD = r"^[ \t-\r]+[A-Za-zÀ-ÖØ-öø-ÿ]+$"
WORD_AND_MARK = r"^[ \t-\r]+[A-Za-zÀ-ÖØ-öø-ÿ]+[.,!?;:]$"


def surely_visible(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Whether a character, by its last two bytes, is white space in no tokenizer's pattern:
    visible ASCII, or U+00C0 to U+07FF."""
    return ((last > 0x20) & (last < 0x7F)) | ((last >= 0x80) & (before >= 0xC3) & (before <= 0xDF))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes at which the rows can be cut without changing their ids."""
    cut = np.zeros(len(data), bool)
    before = np.concatenate([[0], data[:-2]]).astype(np.uint8)
    cut[1:] = WHITESPACE[data[1:]] & surely_visible(data[:-1], before[:len(data) - 1])
    cut[row_starts(offsets)] = True
    return np.flatnonzero(cut)


class ColumnEncoder:
    """Encodes text columns with one tokenizer; lives as long as its worker."""

    def __init__(self, tokenizer: Tokenizer):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
        self.tokenizer = tokenizer
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.n_ids = max(vocab.values()) + 1
        self.word_end = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        # What each token adds to a piece's measure: word ends, or else bytes.
        self.adds = np.zeros(self.n_ids, np.int64)
        for token, i in vocab.items():
            self.adds[i] = token.endswith(self.word_end) if self.word_end else len(token)
        self.known = pa.array([], pa.large_string())
        self.lengths = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def measure(self, pieces: pa.Array) -> np.ndarray:
        """What a piece's tokens add up to; 0 if the piece must be encoded alone."""
        if self.word_end:
            one = pc.match_substring_regex(pieces, ONE_WORD).to_numpy(zero_copy_only=False)
            two = pc.match_substring_regex(pieces, WORD_AND_MARK).to_numpy(zero_copy_only=False)
            return one + 2 * two
        data, offsets = text_buffer(pieces)
        sizes = np.diff(offsets)
        last = data[offsets[1:] - 1]
        joins = WHITESPACE[data[offsets[:-1]]] & (sizes > 1)
        joins &= surely_visible(last, data[np.maximum(offsets[1:] - 2, 0)])
        return np.where(joins, sizes, 0)

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct non-empty pieces and how many each has."""
        measures = self.measure(pieces)
        texts = np.array(pieces.to_pylist(), object)
        joined, alone = np.flatnonzero(measures), np.flatnonzero(measures == 0)
        calls = ["".join(texts[joined[i:i + PIECES_PER_CALL]])
                 for i in range(0, len(joined), PIECES_PER_CALL)]
        flat, row_lengths = self.encode_texts(calls + list(texts[alone]))
        joined_ids = flat[:int(row_lengths[:len(calls)].sum())]
        # A piece ends where the running measure of the ids reaches that of the pieces.
        ends = 1 + np.searchsorted(np.cumsum(self.adds[joined_ids]), np.cumsum(measures[joined]))
        lengths = np.zeros(len(pieces), np.int64)
        lengths[joined] = np.diff(ends, prepend=0)
        lengths[alone] = row_lengths[len(calls):]
        order = np.concatenate([joined, alone])
        starts = np.zeros(len(pieces), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return ragged_take(flat, starts, lengths), lengths

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        arrays = [np.array(i, np.uint32) for i in ids]
        return (np.concatenate([np.zeros(0, np.uint32), *arrays]),
                np.fromiter(map(len, ids), np.int64, len(ids)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column and its row offsets in them; a null text is empty."""
        data, offsets = text_buffer(texts)
        starts = piece_starts(data, offsets) if len(data) else np.zeros(0, np.int64)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        coded = strings(data, np.append(starts, len(data))).dictionary_encode()
        found = pc.index_in(coded.dictionary, self.known)
        new_at = np.flatnonzero(found.is_null().to_numpy(zero_copy_only=False))
        where = found.fill_null(0).to_numpy().astype(np.int64)
        where[new_at] = len(self.known) + np.arange(len(new_at))
        new = coded.dictionary.take(pa.array(new_at))
        new_flat, new_lengths = self.encode_pieces(new)
        flat = np.concatenate([self.flat, new_flat])
        lengths = np.concatenate([self.lengths, new_lengths])
        if len(lengths) <= KNOWN_PIECES:
            self.known = pa.concat_arrays([self.known, new])
            self.flat, self.lengths = flat, lengths
        pieces = where[coded.indices.to_numpy()]
        piece_lengths = lengths[pieces]
        out = ragged_take(flat, (np.cumsum(lengths) - lengths)[pieces], piece_lengths)
        before = np.concatenate([[0], np.cumsum(piece_lengths)])
        return out, before[np.searchsorted(starts, offsets)]

    def encode_closed(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with ``end_id`` after every row."""
        ids, offsets = self.encode(texts)
        return (np.insert(ids, offsets[1:], np.uint32(end_id)),
                offsets + np.arange(len(offsets)))


@lru_cache(maxsize=2)
def column_encoder(path: str) -> ColumnEncoder:
    """The worker's encoder for a tokenizer file, with the pieces it already knows."""
    return ColumnEncoder(Tokenizer.from_file(path))
