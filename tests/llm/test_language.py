"""Word labels against all label sequences, and languages of held-out texts that switch between two."""

from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np

from salescope.llm import language
from tests.llm.corpus import SCHEMA, odd_texts

# Made-up languages: each has its own syllables, and some that all share.
SYLLABLES = {"aa": "ka mo ti ru sen".split(), "bb": "éla vor dim pun gra".split(), "cc": "sho wex yin zul bo".split()}


def speech(lang: str, seed: int, words: int) -> str:
    draw = random.Random(f"{lang}{seed}")
    parts = SYLLABLES[lang] + ["an", "er"]
    return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(1, 4))) for _ in range(words))


def test_chances_match_the_sum_over_all_label_sequences():
    draw = np.random.default_rng(3)
    scores, moves = draw.normal(size=(3, 5, 3)), draw.normal(size=(3, 3))
    lengths = [5, 1, 3]
    inside = np.arange(5) < np.array(lengths)[:, None]
    changes = np.zeros((3, 3))
    got = language.forward_backward(scores, inside, moves, changes)
    expected_changes = np.zeros((3, 3))
    for chain, length in enumerate(lengths):
        paths = list(product(range(3), repeat=length))
        weights = np.exp([sum(scores[chain, k, a] for k, a in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        weights /= weights.sum()
        expected = np.zeros((length, 3))
        for path, weight in zip(paths, weights):
            for place, label in enumerate(path):
                expected[place, label] += weight
            for a, b in zip(path, path[1:]):
                expected_changes[a, b] += weight
        assert np.allclose(got[chain, :length], expected)
    assert np.allclose(changes, expected_changes)


def test_features_belong_to_their_own_word_only():
    words = ["a", "été", "word", "a" * 50, "wordy"]
    together = language.word_features(words)
    for k, word in enumerate(words):
        alone = language.word_features([word])
        assert sorted(together.slots[together.starts[k] : together.starts[k + 1]]) == sorted(alone.slots) and together.hashes[k] == alone.hashes[0]
    assert len(set(together.hashes.tolist())) == len(words)


def test_held_out_texts_and_switches(spark):
    rows = [(i, speech(lang, i, 12 + i % 60), lang, "s", 0) for i in range(450) for lang in [list(SYLLABLES)[i % 3]]]
    rows += [(1000 + i, f"{speech('aa', i, 40)}. {speech('cc', i, 90)}", None, "s", 0) for i in range(10)]
    rows += [(2000, None, "aa", "s", 0), (2001, "12 _ ½!", "bb", "s", 0), (2002, speech("bb", 1, 20_000), None, "s", 0), (None, "kamo", "aa", "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as number", "2 as score", "3 as runs")
    got = {r.doc_id: r for r in language.document_languages(docs).collect()}
    assert len(got) == len(rows) and all(got[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i in got if i is not None)
    held = [i for i in range(450) if got[i].held_out]
    assert len(held) > 100 and sum(got[i].lang_pred == list(SYLLABLES)[i % 3] for i in held) >= 0.98 * len(held)
    for i in range(1000, 1010):
        runs = [run for run in got[i].runs if run.words > 5]
        assert got[i].lang_pred == "cc" and [run.lang for run in runs] == ["aa", "cc"] and abs(runs[0].words - 40) <= 3
    assert got[2000].lang_pred == got[2001].lang_pred == "und" and got[2000].score == got[2001].score == 0
    assert got[2002].lang_pred == "bb" and 0.9 < got[2002].score <= 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(i, text, None, "s", 0) for i, text in odd_texts()], SCHEMA)
    rows = language.document_languages(docs).collect()
    assert len(rows) == len(odd_texts()) and {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}
    assert language.document_languages(docs.limit(0)).count() == 0
