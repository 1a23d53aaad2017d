import random

import corpus_pipeline
from plain import STORY, odd_documents


def test_stages_keep_clean_documents_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names
        left = {r.doc_id for r in kept.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.7 * len(ids)
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} < ids


def test_stages_on_odd_documents(spark):
    docs = odd_documents(spark).withColumnRenamed("n_words", "lang")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts[1] == STORY and not {2, 4, 5, 6, 7, 13} & set(texts)


def test_no_scraps_of_edited_copies_go_on(spark):
    """Made-up texts: a near copy loses nearly all its words as repeats, and then goes."""
    rng = random.Random(1)

    def some(n):
        return [rng.choice(["the", f"word{rng.randrange(4000)}", f"some{rng.randrange(4000)}"]) for _ in range(n)]

    first, other = some(300), some(120)
    copy = [w if i % 60 else f"new{i}" for i, w in enumerate(first)]
    quoting = other + first[100:180]
    docs = spark.createDataFrame([(i, " ".join(t), "en") for i, t in enumerate([first, copy, quoting])],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.cut_repeated_lines(spark, docs, "")
    assert {r.doc_id: r.text.split() for r in kept.collect()} == {0: first, 2: other}


def test_stages_of_an_empty_and_of_an_unlabelled_table(spark):
    docs = odd_documents(spark).withColumnRenamed("n_words", "lang")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang", "id")
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == docs.count()
