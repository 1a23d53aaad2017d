"""Spelling variants, near fingerprints and phrases against plain searches."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from plinth.llm import simhash, spelling
from plinth.llm.simhash import group_near_fingerprints
from plinth.llm.spelling import count_words, group_spellings
from plain import STORY, WORD, odd_documents, texts_of

LOWER = {c: c + 32 for c in range(65, 91)}


def documents(spark, data_root, kind):
    return odd_documents(spark) if kind == "odd" else spark.read.parquet(
        f"{data_root}/{kind}/documents.parquet")


# ----- spelling variants ---------------------------------------------------------------

def one_edit(word, known):
    alphabet = {c for w in known for c in w}
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
    out |= {a + c + b[1:] for a, b in cuts if b for c in alphabet}
    return (out & known.keys()) - {word}


def plain_spellings(n):
    forms, out = {}, {}
    for word in n:
        near = one_edit(word, n)
        best = min(near, key=lambda w: (-n[w], w), default=None)
        forms[word] = best if best and n[best] >= 2 * n[word] else None
        out[word] = (n[word], len(near))
    for word in n:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] += (forms[word], n.get(forms[word]), root)
    return out


def spellings(words):
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in group_spellings(words).collect()}


@pytest.mark.parametrize("kind", ["odd", "sf0.01"])
def test_spellings_of_documents(spark, data_root, kind, monkeypatch):
    monkeypatch.setattr(spelling, "TASK_WORDS", 300)
    docs = documents(spark, data_root, kind)
    n = Counter(run for t in texts_of(docs).values()
                for run in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    n = {w: k for w, k in n.items() if k >= 3 and len(w) >= 5}
    words = count_words(docs)
    assert {r.word: r.n for r in words.collect()} == n
    assert spellings(words) == plain_spellings(n)


def test_spellings_of_made_up_words(spark, monkeypatch):
    """Chains of forms, ties, anagrams, repeated and accented letters, and a very long word."""
    monkeypatch.setattr(spelling, "TASK_WORDS", 50)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", 100)
    rng = random.Random(4)
    n = {"x" * 5000: 3, "x" * 5001: 9, "aaaaaaaaaa": 5, "aaaaaaaaa": 10, "aaaaaaaab": 10, "ÿéèàö": 4}
    for _ in range(400):
        word = "".join(rng.choices("aabcdeéÀ", k=rng.randrange(5, 9)))
        n[word] = rng.choice([3, 3, 6, 12, 25, 100])
    words = spark.createDataFrame(list(n.items()), "word string, n long").repartition(5)
    assert spellings(words) == plain_spellings(n)
    assert spellings(words.limit(0)) == {}


# ----- near fingerprints ------------------------------------------------------------------

def plain_simhash(text):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [words[i:i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id that links of at most four bits reach."""
    group = {}
    for start in sorted(prints):
        waiting = [] if start in group else [start]
        while waiting:
            at = waiting.pop()
            group[at] = start
            waiting += [i for i in prints if i not in group and (prints[i] ^ prints[at]).bit_count() <= 4
                        and not group.update({i: start})]
    return group


@pytest.mark.parametrize("kind", ["odd", "sf0.001", "sf0.01"])
def test_near_fingerprints(spark, data_root, kind, monkeypatch):
    monkeypatch.setattr(simhash, "TASK_PRINTS", 40)
    docs = documents(spark, data_root, kind)
    prints = {i: plain_simhash(t) for i, t in texts_of(docs).items()}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in group_near_fingerprints(docs).collect()}
    groups = plain_groups(prints)
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


@pytest.mark.parametrize("block", [50_000, 300])
def test_trie_join_finds_every_link(spark, monkeypatch, block):
    """Made-up fingerprints: random ones, copies with up to five changed bits, a dense family."""
    monkeypatch.setattr(simhash, "TASK_PRINTS", 100)
    monkeypatch.setattr(simhash, "BLOCK_PRINTS", block)
    monkeypatch.setattr(simhash, "AT_ONCE", 500)
    rng = random.Random(6)

    def changed(p, bits):
        return p ^ sum(1 << k for k in rng.sample(range(64), bits))

    prints = [0, (1 << 64) - 1] + [rng.getrandbits(64) for _ in range(400)]
    prints += [changed(rng.choice(prints), rng.randrange(1, 6)) for _ in range(900)]
    centre = rng.getrandbits(64)
    prints = dict(enumerate({*prints, *(changed(centre, rng.randrange(1, 5)) for _ in range(700))}))
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in prints.items()]
    links = simhash.find_links(spark.createDataFrame(rows, "print long, first_doc long")).collect()
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    got = {}
    for start in prints:
        waiting = [] if start in got else [start]
        while waiting:
            at = waiting.pop()
            if at not in got:
                got[at] = start
                waiting += near[at]
    assert got == plain_groups(prints)


def test_fingerprints_of_rows_without_id_and_of_no_rows(spark):
    rows = [(None, STORY), (3, STORY), (2, STORY + " And more."), (7, None), (8, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in group_near_fingerprints(docs).collect()}
    assert {(None, None), (7, 7), (8, 7)} < got and len(got) == 5
    assert group_near_fingerprints(docs.limit(0)).count() == 0


# ----- phrases ------------------------------------------------------------------------------

def plain_phrases(rows, top=2000):
    f, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\t]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                f[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in f.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= 10}
        gone = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:])
                if 100 * a >= 50 * own[q]}
        scored = []
        for p, a in found.items():
            if p not in gone:
                score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)
