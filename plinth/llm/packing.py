"""Packing of documents into training sequences of a fixed length.

Lengths are placed longest first; each goes to the open pack with the most room left
(shortest pack first). This is done on the histogram of lengths, so the work depends on
the sequence length, not on the number of documents. Documents then take their places
by their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.encoding import column_encoder
from plinth.llm.ranks import rank_in_groups
from plinth.llm.shared import stored
from plinth.llm.textarrays import slices

# Text encoded at once; smaller runs keep a worker's arrays small.
SLICE_BYTES = 1 << 20
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each document, close it with ``end_id`` and cut it every ``max_length`` ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = column_encoder(tokenizer_path)
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                ids, offsets = encoder.encode_closed(rows.column("text"), end_id)
                tokens = np.diff(offsets)
                pieces = -(-tokens // max_length)
                row = np.repeat(np.arange(len(tokens)), pieces)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = nth * max_length
                length = np.minimum(max_length, tokens[row] - start)
                begin = offsets[row] + start
                sums = [zlib.crc32(ids[a:b].astype("<u4"))
                        for a, b in zip(begin, begin + length, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(row)), pa.array(start), pa.array(length),
                     pa.array(sums, pa.int64()), pa.array(tokens[row])],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, PIECE_SCHEMA)


def pack_lengths(counts: dict[int, int], max_length: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that share a sequence, and how many sequences follow each."""
    # By room left: patterns and how many packs have them.
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in range(max_length, length - 1, -1):
            while left and by_room[room]:
                pattern, packs = by_room[room].pop()
                taken = min(packs, left)
                if packs > taken:
                    by_room[room].append((pattern, packs - taken))
                by_room[room - length].append(((*pattern, length), taken))
                left -= taken
            if not left:
                break
        if left:
            per_pack = max_length // length
            if left >= per_pack:
                by_room[max_length - per_pack * length].append(
                    ((length,) * per_pack, left // per_pack))
            if rest := left % per_pack:
                by_room[max_length - rest * length].append(((length,) * rest, 1))
    return [p for room in sorted(by_room) for p in by_room[room]]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, end rank, first sequence, offset): the pieces of a length
    with these ranks lie at ``offset`` in consecutive sequences."""
    out, used, sequence = [], defaultdict(int), 0
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            out.append((length, used[length], used[length] + packs, sequence, offset))
            used[length] += packs
            offset += length
        sequence += packs
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document with its sequence and its offset in that sequence.

    Every id lies in exactly one piece, and the pieces of a sequence follow each other
    without gaps. A null text is an empty document: one end id. ``id_col`` must tell the
    documents apart; null ids are allowed once. An empty table gives no rows.
    """
    pieces = stored(cut_documents(docs, tokenizer_path, end_id, max_length, id_col, text_col),
                    "pieces")
    # At most max_length rows.
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = docs.sparkSession.createDataFrame(
        places(pack_lengths(counts, max_length)),
        "length long, first_rank long, end_rank long, first_sequence long, offset long")
    ranked = rank_in_groups(pieces, "length", ["doc_id", "start", "ids_crc32"], "rank")
    inside = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    return ranked.join(F.broadcast(table.withColumnRenamed("length", "of_length")),
                       (F.col("length") == F.col("of_length")) & inside).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset")
