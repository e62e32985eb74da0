"""The language labeller on invented languages, made up for the tests, and forward-backward against a plain loop."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketlens.llm import languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["stra", "chen", "ung", "eif"], "cc": ["éo", "ñi", "ções", "ão"]}


def words(rnd, lang, n):
    return ["".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) + rnd.choice(["", "", ",", "."]) for _ in range(n)]


def rows(seed=1, n=120):
    rnd = random.Random(seed)
    langs = [rnd.choice(list(SYLLABLES)) for _ in range(n)]
    return [(i, " ".join(words(rnd, lang, rnd.randint(1, 60))), lang, "x", "y") for i, lang in enumerate(langs)]


SCHEMA = "doc_id bigint, text string, lang string, lang_pred string, hash string"


@pytest.fixture(scope="module")
def model(spark):
    return languages.fit_from(spark.createDataFrame(rows() + [(None, None, "aa", "", ""), (1, "", "dd", "", ""), (2, "ka lo", None, "", "")], SCHEMA))


def test_forward_backward_equals_a_plain_loop(monkeypatch):
    monkeypatch.setattr(languages, "BLOCK", 5)
    rnd = np.random.default_rng(2)
    sizes = np.array([3, 17, 1, 5, 10, 11, 40])
    emission, move = rnd.random((sizes.sum(), 3)) + 1e-3, rnd.random((3, 3)) + 1e-3
    found, pairs = languages.forward_backward(emission, sizes, move, with_pairs=True)
    begin, expected = 0, np.zeros((3, 3))
    for size in sizes:
        own, ahead, behind = emission[begin:begin + size], [np.ones(3) / 3], [np.ones(3)]
        for e in own:
            ahead.append(ahead[-1] @ move * e)
        for e in own[::-1]:
            behind.insert(0, move @ (e * behind[0]))
        for t in range(size):
            both = ahead[t + 1] * behind[t + 1]
            assert found[begin + t] == pytest.approx(both / both.sum())
            pair = ahead[t][:, None] * move * own[t] * behind[t + 1]
            expected += pair / pair.sum()
        begin += size
    # Transitions into a block's first word count from the state that enters it.
    assert pairs == pytest.approx(expected)


def test_documents_it_never_saw(spark, model):
    held_out = rows(seed=2)
    found = {r.doc_id: r for r in languages.label(spark.createDataFrame(held_out, SCHEMA), model).collect()}
    assert model.languages == ["aa", "bb", "cc"] and len(found) == len(held_out)
    assert np.mean([found[i].lang_pred == lang for i, _, lang, *_ in held_out]) > 0.97
    assert all(0 < r.score <= 1 and r.runs[0].start == 0 for r in found.values())


def test_text_that_changes_between_languages(spark, model):
    rnd, data, truth = random.Random(5), [], []
    for i in range(40):
        parts = [(lang, words(rnd, lang, rnd.randint(8, 200))) for lang in rnd.sample(list(SYLLABLES), 3)]
        data.append((i, "\n".join(" ".join(p) for _, p in parts), None, "", ""))
        truth.append([lang for lang, p in parts for _ in p])
    right = total = 0
    for r in languages.label(spark.createDataFrame(data, SCHEMA), model).collect():
        labels = [run.lang for run in r.runs for _ in range(run.start, run.end)]
        assert len(labels) == len(truth[r.doc_id])
        right += sum(a == b for a, b in zip(labels, truth[r.doc_id]))
        total += len(labels)
        assert r.lang_pred == max(SYLLABLES, key=labels.count) or r.score < 0.5
    assert right / total > 0.98


def test_odd_texts(spark, model):
    data = [(1, None), (2, ""), (3, " \t\n"), (4, "12 -- 34"), (5, "ka"), (None, "stra" * 50_000), (5, "ka"), (6, "ka lo mi " * 40_000), (7, "漢字 😀")]
    docs = spark.createDataFrame(data, "doc_id bigint, text string")
    found = sorted(map(tuple, languages.label(docs, model).select("doc_id", "lang_pred", "score").collect()), key=str)
    assert len(found) == len(data)
    assert [f[1:] for f in found if f[0] in (1, 2, 3, 4)] == [("und", 0.0)] * 4
    assert {f[0]: f[1] for f in found if f[0] in (5, 6, None)} == {5: "aa", 6: "aa", None: "bb"}
    assert [f[1] in model.languages for f in found if f[0] == 7] == [True]
    unlearned = languages.fit_from(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in languages.label(docs, unlearned).collect()} == {"und"}
    assert languages.label(docs.limit(0), model).count() == 0
