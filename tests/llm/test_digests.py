import hashlib
import os
import textwrap
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from plinth.llm.fingerprints import fingerprint_with_edits
from plinth.llm.licenses import HEADERS, license_texts, scan_licenses
from plinth.llm.sentencepiece_files import encode_and_decode
from plinth.llm.sharding import assign_shards, settle
from plain import by_id, crc, odd_documents, texts_of


def documents(spark, data_root, kind):
    return odd_documents(spark) if kind == "odd" else spark.read.parquet(
        f"{data_root}/{kind}/documents.parquet")


@pytest.mark.parametrize("kind", ["odd", "sf0.001"])
def test_sentencepiece_ids_and_round_trip(spark, data_root, kind):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, data_root, kind)
    library = SentencePieceProcessor(model_file=path)
    got = by_id(encode_and_decode(docs, path)).set_index("doc_id")
    for i, text in texts_of(docs).items():
        ids = library.encode(text or "")
        assert (got.n_ids[i], got.ids_crc32[i]) == (len(ids), crc(ids))
        assert got.decoded_crc32[i] == zlib.crc32((text or "").encode())
    assert got.round_trip.all() and got.parity.all()
    assert encode_and_decode(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("kind", ["odd", "sf0.01"])
def test_shards_are_even_and_slots_gapless(spark, data_root, kind):
    docs = documents(spark, data_root, kind)
    got = assign_shards(docs, 8).toPandas()
    texts = texts_of(docs)
    assert sorted(got.doc_id) == sorted(texts)
    for r in got.itertuples():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    counts = got.groupby("shard").doc_id.count().reindex(range(8), fill_value=0)
    assert counts.max() - counts.min() <= 1
    for _, own in got.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))


def test_one_more_shard_moves_few_rows():
    counts = {tick: 20 + tick % 7 for tick in range(1 << 14)}

    def owners(shards):
        return {(t, r): s for t, a, b, s, _ in settle(counts, shards) for r in range(a, b)}

    before, after = owners(8), owners(9)
    assert len(before) == len(after) == sum(counts.values())
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert moved < 0.3


@pytest.mark.parametrize("kind", ["odd", "sf0.01"])
def test_fingerprints_follow_edits(spark, data_root, kind):
    docs = documents(spark, data_root, kind)
    texts = [(i, t or "") for i, t in sorted(texts_of(docs).items())]
    got = by_id(fingerprint_with_edits(docs))
    assert list(got.doc_id) == [i for i, _ in texts]
    for k, (_, text) in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[(k + 1) % len(texts)][1][:half]
        assert got.n_chars[k] == len(text)
        assert got.edited_sha256[k] == hashlib.sha256(edited.encode()).hexdigest()
    prints = pd.Series(got.fingerprint.values, [t for _, t in texts])
    assert (prints.groupby(level=0).nunique() == 1).all()
    assert got.near_edited.between(0, 1).all() and got.near_next.between(0, 1).all()
    if kind != "odd":
        long = got[got.n_chars > 300]
        assert long.near_edited.mean() > 0.25 and long.near_next.mean() < 0.05


def test_fingerprint_of_one_and_of_no_document(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    row = fingerprint_with_edits(docs).first()
    assert row.edited_sha256 == hashlib.sha256(b"a b a b").hexdigest() and row.n_chars == 7
    assert fingerprint_with_edits(docs.limit(0)).count() == 0


def test_licenses_come_from_notices_or_the_nearest_directory(spark):
    # A made-up file tree.
    files = [
        ("a/LICENSE", "The whole tree.\nReleased under the MIT License."),
        ("a/x.py", "code"), ("a/b/x.py", "code\nLicensed under the Apache License, Version 2.0."),
        ("a/b/y.py", None), ("a/b/c/COPYING", "Licensed under CC BY-NC 4.0"),
        ("a/b/c/d/z.py", "we drove under the bridge with a license"), ("e/x.py", ""),
        ("top.py", "This work is licensed under the GNU General Public License, version 3."),
        (None, "Released under the MIT License."),
    ]
    table = spark.createDataFrame([(*f, "own") for f in files],
                                  "path string, text string, license string")
    got = {r.path: (r.license, r.license_from) for r in scan_licenses(table).collect()}
    assert got == {
        "a/LICENSE": ("MIT", None), "a/x.py": ("MIT", "a"), "a/b/x.py": ("Apache-2.0", None),
        "a/b/y.py": ("MIT", "a"), "a/b/c/COPYING": ("CC-BY-NC-4.0", None),
        "a/b/c/d/z.py": ("CC-BY-NC-4.0", "a/b/c"), "e/x.py": (None, None),
        "top.py": ("GPL-3.0", None), None: (None, None)}
    assert scan_licenses(table.limit(0)).count() == 0


def test_the_apache_header_on_one_line_is_a_notice(spark):
    header = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
              "this file except in compliance with the License.")
    files = spark.createDataFrame([("a.py", header)], "path string, text string")
    assert scan_licenses(files).first().license == "Apache-2.0"


def test_license_texts_headers_and_tags(spark):
    """Licence files, headers with comment marks and odd line breaks, and SPDX tags."""
    texts = dict(license_texts())
    headers = {name: text for group in HEADERS for name, text in group}
    code = "\n".join(f"value_{i} = compute({i})" for i in range(60))
    rows = [(f"{name}/COPYING", "Copyright 2020 A. Nobody\n\n" + text, name)
            for name, text in texts.items()]
    rows += [(f"h/{name}.py", "# " + "\n# ".join(textwrap.wrap(text, 50)) + "\n" + code, name)
             for name, text in headers.items()]
    rows += [("t/a.c", "// SPDX-License-Identifier: MIT\n" + code, "MIT"),
             ("t/b.c", "/* SPDX-License-Identifier: GPL-2.0-only */", "GPL-2.0"),
             ("t/c.c", code, None), ("GPL-3.0/src/x.c", code, "GPL-3.0")]
    files = spark.createDataFrame([r[:2] for r in rows], "path string, text string")
    got = {r.path: r.license for r in scan_licenses(files).collect()}
    assert got == {path: name for path, _, name in rows}


def test_every_license_line_is_found(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    notice = r"(?m)^(Licensed under|Released under the MIT|This work is licensed under)"
    files = docs.select(F.concat(F.lit("d/"), "doc_id").alias("path"), "text")
    wrong = scan_licenses(files).where(F.col("license").isNotNull() != F.col("text").rlike(notice))
    assert wrong.count() == 0
