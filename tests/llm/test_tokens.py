import os

import pytest
from tokenizers import Tokenizer

from plinth.llm.packing import pack_documents, pack_lengths
from plinth.llm.shared import new_folder
from plinth.llm.token_files import read_token_files, write_token_files
from plain import by_id, crc, odd_documents, texts_of


def plain_ids(name, texts, end_id):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id]
            for i, t in sorted(texts.items())}


def documents(spark, data_root, kind):
    return odd_documents(spark) if kind == "odd" else spark.read.parquet(
        f"{data_root}/sf0.001/documents.parquet")


@pytest.mark.parametrize("kind", ["odd", "table"])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_files_hold_the_ids_of_whole_texts_in_order(spark, data_root, kind, name):
    docs = documents(spark, data_root, kind)
    folder = new_folder(spark, "tokens")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], name), 2, folder)
    start, want = 0, []
    for i, ids in plain_ids(name, texts_of(docs), 2).items():
        want.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    assert list(by_id(read_token_files(spark, folder)).itertuples(index=False, name=None)) == want


def test_files_of_an_empty_table(spark):
    folder = new_folder(spark, "tokens")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(odd_documents(spark).limit(0), path, 2, folder)
    assert read_token_files(spark, folder).count() == 0


@pytest.mark.parametrize("kind", ["odd", "table"])
def test_packing_places_every_token_once(spark, data_root, kind):
    docs = documents(spark, data_root, kind)
    name = "word_bpe_49k.json"
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], name), 1).toPandas()
    want = plain_ids(name, texts_of(docs), 1)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = want.pop(doc_id)
        assert (own.doc_tokens == len(ids)).all()
        assert list(own.start) == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert list(own.ids_crc32) == [crc(ids[a:a + n]) for a, n in zip(own.start, own.length)]
    assert not want
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048
    assert sorted(pieces.sequence_id.unique()) == list(range(pieces.sequence_id.nunique()))
    if kind == "table":
        assert pieces.length.sum() / (2048 * pieces.sequence_id.nunique()) > 0.95


def test_packing_an_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack_documents(odd_documents(spark).limit(0), path, 1).count() == 0


def test_open_packs_take_several_pieces_of_one_length():
    counts = {1100: 20_000, 60: 400_000}
    patterns = pack_lengths(counts, 2048)
    for length, count in counts.items():
        assert sum(pattern.count(length) * packs for pattern, packs in patterns) == count
    assert all(sum(pattern) <= 2048 for pattern, _ in patterns)
    used = sum(length * count for length, count in counts.items())
    assert used / (2048 * sum(packs for _, packs in patterns)) > 0.97
