"""Token ids as flat binary files that a training job can memory-map.

A corpus is a folder with three files per part, in ascending document order over all
parts, and a table of the parts:

- ``part-N.ids``: the ids one after the other, unsigned little-endian integers of 16
  bits if the vocabulary allows it, else of 32 bits;
- ``part-N.offsets``: where each document starts in the part, then the part's end, as
  64-bit integers;
- ``part-N.docs``: the documents' own ids as 64-bit integers;
- ``parts``: Parquet rows (part, documents, tokens, id_bytes). The running sum of
  ``tokens`` gives each part's base in the whole corpus.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.encoding import column_encoder
from plinth.llm.shared import open_folder
from plinth.llm.textarrays import slices

PARTS_SCHEMA = "part long, documents long, tokens long, id_bytes long"
TOKENS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
# Stands for a null document id in the files.
NO_ID = -(1 << 63)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``docs`` and write them to ``folder`` in ascending order of ``id_col``.

    Every document is closed with ``end_id``; a null text is empty, so it has only that.
    A null id sorts first; rows with equal ids follow each other in order of their text.
    Other columns are ignored, and an empty table gives a corpus without parts. A task
    writes under a name of its own and renames at its end, so a repeated or doubled task
    leaves one whole part.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder = column_encoder(tokenizer_path)
        kind = np.dtype("<u2" if max(encoder.n_ids, end_id + 1) <= 1 << 16 else "<u4")
        files, where = open_folder(folder)
        files.create_dir(where, recursive=True)
        kinds = ("ids", "offsets", "docs")
        own = {k: f"{where}/.{uuid.uuid4().hex}.{k}" for k in kinds}
        out = {k: files.open_output_stream(own[k]) for k in kinds}
        documents = tokens = 0
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, offsets = encoder.encode_closed(rows.column("text"), end_id)
                out["ids"].write(ids.astype(kind).tobytes())
                out["offsets"].write((tokens + offsets[:-1]).astype("<i8").tobytes())
                out["docs"].write(
                    rows.column("id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                documents, tokens = documents + rows.num_rows, tokens + len(ids)
        out["offsets"].write(np.array([tokens], "<i8").tobytes())
        for k in kinds:
            out[k].close()
            files.move(own[k], f"{where}/part-{part:06d}.{k}")
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "documents": [documents], "tokens": [tokens],
             "id_bytes": [kind.itemsize]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, PARTS_SCHEMA).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its id, its start in the whole corpus, its length and the
    unsigned CRC-32 of its ids as little-endian 32-bit integers.

    Only the list of parts passes through the driver; tasks map the files.
    """
    base, parts = 0, []
    for p in spark.read.parquet(f"{folder}/parts").orderBy("part").collect():
        if p.documents:
            parts.append((p.part, base, p.id_bytes))
        base += p.tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, where = open_folder(folder)

        def mapped(part: int, kind: str, dtype: str) -> np.ndarray:
            path = f"{where}/part-{part:06d}.{kind}"
            if files.type_name == "local":
                return np.memmap(path, dtype, "r")
            with files.open_input_file(path) as f:
                return np.frombuffer(f.read_buffer(), dtype)

        for batch in batches:
            for part, start, id_bytes in zip(*batch.to_pydict().values(), strict=True):
                ids = mapped(part, "ids", f"<u{id_bytes}")
                offsets, docs = mapped(part, "offsets", "<i8"), mapped(part, "docs", "<i8")
                for at in range(0, len(docs), 10_000):
                    own = docs[at:at + 10_000]
                    edges = offsets[at:at + len(own) + 1]
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in
                            zip(edges[:-1], edges[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, mask=own == NO_ID), pa.array(start + edges[:-1]),
                         pa.array(np.diff(edges)), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    table = spark.createDataFrame(parts, "part long, base long, id_bytes long")
    return table.repartition(max(1, len(parts))).mapInArrow(read, TOKENS_SCHEMA)
