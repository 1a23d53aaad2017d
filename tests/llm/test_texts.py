import os
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plinth.llm import similar
from plinth.llm.language import fit_language_model, identify_language
from plinth.llm.lines import remove_repeated_lines, without_spans
from plinth.llm.quality import judge_quality
from plinth.llm.shared import stored
from plinth.llm.similar import join_similar
from plain import STORY, by_id, components, odd_documents, quality_counts, texts_of


def documents(spark, data_root, kind):
    return odd_documents(spark) if kind == "odd" else spark.read.parquet(
        f"{data_root}/{kind}/documents.parquet")


@pytest.mark.parametrize("kind", ["odd", "sf0.001", "sf0.01"])
def test_quality_counts(spark, data_root, kind):
    docs = documents(spark, data_root, kind)
    got = by_id(judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed"))
    want = [(i, *quality_counts(t)) for i, t in sorted(texts_of(docs).items())]
    assert list(got.itertuples(index=False, name=None)) == want


def test_quality_rules_keep_good_and_drop_bad_documents(spark, data_root):
    judged = judge_quality(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")).join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").where(~F.col("base_failed"))
    shares = {r.quality: r.share for r in judged.groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.99 and shares[0] < 0.1


@pytest.mark.parametrize("kind", ["odd", "sf0.001", "sf0.01"])
def test_similar_documents(spark, data_root, kind):
    docs = documents(spark, data_root, kind)
    got = join_similar(docs).toPandas().set_index("doc_id").component_id.to_dict()
    assert got == components(texts_of(docs))


def test_similar_short_texts_and_chains(spark, monkeypatch):
    """Edited copies of short texts, whose links lie close to the threshold; families of
    more than one block."""
    monkeypatch.setattr(similar, "BLOCK", 15)
    rng = random.Random(5)
    texts = {}
    for base in range(40):
        words = [f"w{rng.randrange(10_000)}" for _ in range(rng.choice([8, 9, 12, 30, 70, 200]))]
        for _ in range(12):
            texts[len(texts)] = " ".join(words)
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(words))
                words[at:at + rng.randrange(2)] = [f"w{rng.randrange(10_000)}"]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = join_similar(docs).toPandas().set_index("doc_id").component_id.to_dict()
    assert got == components(texts)


def test_similar_documents_of_an_empty_table(spark):
    assert join_similar(odd_documents(spark).limit(0)).count() == 0


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where(F.length("text") > 60)
    model = fit_language_model(docs.where("doc_id % 4 <> 2"))
    found = identify_language(docs.where("doc_id % 4 = 2"), model).join(docs, "doc_id")
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")),
                         F.avg(F.col("accepted").cast("int"))).first()
    assert right[0] > 0.98 and right[1] > 0.98


def test_copies_of_one_text_do_not_crowd_out_its_language(spark):
    # Made-up texts: one language has 15 of them, one of which stands there 20,000 times.
    docs = spark.range(20_000).select(
        F.explode(F.array(F.struct(F.lit("xx").alias("lang"), F.lit("copied words").alias("text")),
                          F.struct(F.lit("yy").alias("lang"), F.concat(
                              F.lit("other text "), F.col("id") % 15).alias("text")))).alias("d"),
        "id").select("d.*", "id")
    few = spark.range(14).select(F.lit("xx").alias("lang"), F.concat(
        F.lit("wenige Worte "), F.col("id")).alias("text"), "id")
    model = fit_language_model(docs.union(few), per_language=20)
    assert set(model.languages) == {"xx", "yy"} and len(model.languages) == 8


def test_language_of_odd_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    model = fit_language_model(docs)
    found = by_id(identify_language(odd_documents(spark), model)).set_index("doc_id")
    assert set(found.index[found.lang_pred == "und"]) == {4, 5, 6, 19}
    assert not found.accepted[[4, 5, 6, 19]].any() and found.score.between(0, 1).all()
    noise = spark.createDataFrame([(1, "zqxj kvwq xzzq qqjx " * 30)], "doc_id long, text string")
    assert not identify_language(noise, model).first().accepted


def test_repeated_lines_of_odd_documents(spark):
    docs = odd_documents(spark)
    before, after = texts_of(docs), texts_of(remove_repeated_lines(docs))
    assert after[1] == STORY and after[2] == ""
    assert after[14] == "Hello. Other words here."
    assert after[3].startswith("They took the cheese") or after[3] == before[3]
    changed = {i for i in before if before[i] != after[i]}
    assert changed <= {2, 3, 12, 14} and remove_repeated_lines(docs).columns == [
        *docs.columns, "n_removed_lines"]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_lines_match_a_plain_search(spark):
    """Texts put together from shared lines: every run of 40 words seen before goes."""
    rng = random.Random(3)
    pool = [" ".join(f"v{rng.randrange(5000)}" for _ in range(rng.choice([2, 9, 17, 45]))) + "."
            for _ in range(60)]
    texts = {i: "\n".join(rng.choices(pool, k=rng.randrange(1, 14))) for i in range(150)}
    for i in range(0, 150, 3):
        a = rng.randrange(150)
        texts[i] += "\n" + texts[a][:len(texts[a]) // 2].rpartition("\n")[0]
    seen, want = set(), {}
    for i, text in texts.items():
        words, parts = text.split(), re.findall(r"\S+\s*", text)
        gone = set()
        for a in range(len(words) - 39):
            run = tuple(words[a:a + 40])
            if run in seen:
                gone.update(range(a, a + 40))
            seen.add(run)
        want[i] = "".join(x for k, x in enumerate(parts) if k not in gone)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert texts_of(remove_repeated_lines(docs)) == want


def test_repeated_passages_are_found_inside_lines(spark):
    """Runs of 40 words seen before go word by word, wherever they start and end."""
    rng = random.Random(8)

    def some(n):
        return [f"w{rng.randrange(9000)}" for _ in range(n)]

    passages = [some(n) for n in (39, 40, 41, 55, 90)]
    texts = {}
    for i in range(60):
        p = rng.choice(passages)
        start = rng.choice([0, 0, 3, 12])
        texts[i] = some(rng.randrange(30)) + p[start:] + some(rng.randrange(1, 30))
    seen, want = set(), {}
    for i, words in texts.items():
        gone = set()
        for a in range(len(words) - 39):
            run = tuple(words[a:a + 40])
            if run in seen:
                gone.update(range(a, a + 40))
            seen.add(run)
        want[i] = [w for k, w in enumerate(words) if k not in gone]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()],
                                 "doc_id long, text string")
    assert {i: t.split() for i, t in texts_of(remove_repeated_lines(docs)).items()} == want


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {n for n in re.findall(r"shuffle_\d+_\d+_\d+\.data", files.mkString(" "))}

    before = shuffled()
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert not shuffled() - before
    assert sorted(tuple(r) for r in table.collect()) == [(k, 143 if k < 6 else 142) for k in range(7)]


def test_repeated_lines_leave_no_passing_tables(spark):
    # Made-up passages of 50 words, of which two documents share one.
    texts = [" ".join(f"w{i}x{j}" for j in range(50)) for i in (1, 2, 1)]
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(folder))
    cut = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert texts_of(cut) == {0: texts[0], 1: texts[1], 2: ""}
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert left == {"whole-repeats", "ends", "repeats"}


def test_memory_for_cutting_passages_is_bounded():
    text = "one two three four " * 5_000
    texts = pa.array([text] * 200)
    spans = pa.array([[{"first": 0, "last": 9}]] * 200)
    tracemalloc.start()
    cut = without_spans.func(texts, spans)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cut.field("text").to_pylist() == [text[len("one two three four " * 2 + "one two "):]] * 200
    assert cut.field("lines").to_pylist() == [1] * 200
    assert peak < 5 * len(text) * 200
