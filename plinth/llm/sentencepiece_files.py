"""SentencePiece models run by the tokenizers library: encoding and decoding.

The model file is read field by field and rebuilt: its normaliser, the marker for spaces,
unigram scores or byte-pair merges, and the fallback to bytes. What the rebuilt tokenizer
gives for a piece of text is compared with the sentencepiece library the first time a
worker meets that piece, so parity is verified for all text, not for a sample.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from plinth.llm.encoding import ColumnEncoder
from plinth.llm.textarrays import ragged_take, slices, text_buffer

MARKER = "▁"
# Values of the model file's format.
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNIGRAM, BPE = 1, 2
# Pieces of these characters are encoded many to a call.
PLAIN = r"^ +[A-Za-zÀ-ÖØ-öø-ÿ.,!?;:]+$"


class Model(NamedTuple):
    pieces: list[tuple[str, float, int]]  # text, score, kind
    kind: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    trims_spaces: bool


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (number, value) pairs of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            yield tag >> 3, data[at:at + size]
            at += size


def read_model(path: str) -> Model:
    with open(path, "rb") as f:
        parts = list(fields(f.read()))
    pieces = []
    for own in (dict(fields(v)) for k, v in parts if k == 1):
        score = struct.unpack("<f", own[2])[0] if 2 in own else 0.0
        pieces.append((own.get(1, b"").decode(), score, own.get(3, NORMAL)))
    trainer = {k: v for n, part in parts if n == 2 for k, v in fields(part)}
    normaliser = {k: v for n, part in parts if n == 3 for k, v in fields(part)}
    return Model(pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)),
                 normaliser.get(2, b""), bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1)))


def merges(model: Model) -> list[tuple[str, str]]:
    """Pairs of pieces that join into a piece, the best-scored result first."""
    ids = {p: i for i, (p, _, kind) in enumerate(model.pieces) if kind == NORMAL}
    found = [(-model.pieces[i][1], ids[p[:k]], ids[p[k:]], p[:k], p[k:])
             for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
    return [(a, b) for *_, a, b in sorted(found)]


def rebuild(model: Model) -> Tokenizer:
    """The tokenizer for texts to which the dummy prefix, a space, was already added."""
    unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), None)
    if model.kind == UNIGRAM:
        core = models.Unigram([(p, score) for p, score, _ in model.pieces], unknown,
                              model.byte_fallback)
    elif model.kind == BPE:
        core = models.BPE({p: i for i, (p, *_) in enumerate(model.pieces)}, merges(model),
                          unk_token=None if unknown is None else model.pieces[unknown][0],
                          fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"model kind {model.kind} is neither unigram nor byte-pair encoding")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trims_spaces:
        steps.append(normalizers.Replace(Regex(" {2,}"), " "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    if not any(MARKER in p.lstrip(MARKER) for p, *_ in model.pieces):
        # No piece reaches into the next word, so words can be encoded one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex(f"{MARKER}*[^{MARKER}]+|{MARKER}+"), "isolated")
    return tokenizer


class PieceEncoder(ColumnEncoder):
    """Encodes text columns as a SentencePiece model does, and decodes them."""

    def __init__(self, path: str):
        self.model = read_model(path)
        super().__init__(rebuild(self.model))
        self.library = SentencePieceProcessor(model_file=path)
        self.differs = False
        known = {p for p, *_ in self.model.pieces}
        joins = not self.model.charsmap and not self.model.trims_spaces
        self.plain = PLAIN if joins and all(c in known for c in "azAZÀÿ.,!?;:") else None
        raw = [bytes([int(p[3:5], 16)]) if kind == BYTE else
               p.replace(MARKER, " ").encode() if kind == NORMAL else b""
               for p, _, kind in self.model.pieces]
        self.adds = np.array([len(b.decode(errors="replace")) for b in raw])
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_lengths = np.array([len(b) for b in raw])
        self.marker_id = self.library.piece_to_id(MARKER)

    def measure(self, pieces: pa.Array) -> np.ndarray:
        if not self.plain:
            return np.zeros(len(pieces), np.int64)
        plain = pc.match_substring_regex(pieces, self.plain).to_numpy(zero_copy_only=False)
        return np.where(plain, pc.utf8_length(pieces).to_numpy(), 0)

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        flat, lengths = super().encode_texts(texts)
        # The library adds the dummy prefix itself, so the space before a text is left out.
        # Before anything but a space, the prefix is a piece of its own.
        spaced = np.array([t[:1] == " " and len(t) > 1 for t in texts], bool)
        ids = self.library.encode([t[1:] if s else t for t, s in zip(texts, spaced, strict=True)],
                                  num_threads=1)
        if self.model.dummy_prefix and not self.model.trims_spaces:
            ids = [[self.marker_id] if t == " " else i if s else i[1:]
                   for t, i, s in zip(texts, ids, spaced, strict=True)]
            want = np.fromiter((i for own in ids for i in own), np.uint32)
            self.differs |= not np.array_equal(want, flat)
        return flat, lengths

    def encode_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and row offsets; a null or empty text has no ids."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self.model.dummy_prefix:
            prefixed = pc.binary_join_element_wise(
                pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return self.encode(texts)

    def decode_rows(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts' bytes and their offsets, without the dummy prefix."""
        lengths = self.raw_lengths[ids]
        starts = np.cumsum(self.raw_lengths) - self.raw_lengths
        data = ragged_take(self.raw, starts[ids], lengths)
        edges = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        if self.model.dummy_prefix:
            filled = edges[1:] > edges[:-1]
            data = np.delete(data, edges[:-1][filled])
            edges = edges - np.concatenate([[0], np.cumsum(filled)])
        return data, edges


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_and_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Rows (doc_id, n_ids, ids_crc32, decoded_crc32, round_trip, parity), one per document.

    ``round_trip`` tells whether the decoded bytes are those of the text; a normaliser
    that changes text makes it false. ``parity`` tells whether the sentencepiece library
    agreed on all pieces met so far. A null text is empty and has no ids.
    """


    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, offsets = encoder.encode_rows(rows.column("text"))
                data, edges = encoder.decode_rows(ids, offsets)
                given, given_edges = text_buffer(rows.column("text"))
                crcs, decoded, same = [], [], []
                for i in range(rows.num_rows):
                    crcs.append(zlib.crc32(ids[offsets[i]:offsets[i + 1]].astype("<u4")))
                    text = data[edges[i]:edges[i + 1]].tobytes()
                    decoded.append(zlib.crc32(text))
                    same.append(text == given[given_edges[i]:given_edges[i + 1]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(offsets)), pa.array(crcs, pa.int64()),
                     pa.array(decoded, pa.int64()), pa.array(same, pa.bool_()),
                     pa.array([not encoder.differs] * rows.num_rows, pa.bool_())],
                    names=["doc_id", "n_ids", "ids_crc32", "decoded_crc32", "round_trip",
                           "parity"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_ids long, ids_crc32 long, decoded_crc32 long, "
                                "round_trip boolean, parity boolean")
