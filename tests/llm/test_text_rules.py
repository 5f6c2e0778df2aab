"""Tokens, quality counts, secrets, shards, benchmark copies and toxicity on small invented texts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from salescope.llm import byte_bpe, decontamination, quality, secret_scan, sharding, toxicity
from salescope.llm.words import word_hashes
from tests.llm.corpus import odd_texts, prose, table


def test_token_ids_equal_byte_pair_encoding_by_rank(spark):
    texts = [*(t for _, t in odd_texts()), "it's  two\n\n spaces ", " lead", "a,b. C.,d 12٣½ \x1c\x85\xa0x", "don't\r\n\t'll"]
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encoded_documents(table(spark, list(enumerate(texts)))).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest() and row.n_tokens == len(row.ids) // 4


def test_words_that_texts_share_are_encoded_once():
    coder = byte_bpe.ByteBpe(byte_bpe.build_model(byte_bpe.read_ranks(byte_bpe.vocabulary_path())))
    model, given = coder._pieces, []

    class Counted:
        def encode(self, texts, **options):
            given.extend([texts] if isinstance(texts, str) else texts)
            return model.encode(texts, **options)

    coder._pieces = Counted()
    # Two spaces in a row, punctuation and other neighbours don't make a word new.
    texts = [f"{first}  shared words, shared words. {last}" for first in ("one", "two") for last in ("words", "shared")] * 50
    ids = list(coder.encode(texts))
    assert coder.decode_all(ids) == [text.encode() for text in texts]
    assert sum(map(len, given)) <= len("one two  shared words,.")


def test_quality_counts_and_verdicts(spark):
    good = [(i, prose(i, 120)) for i in range(30)]
    repeated = "\n".join(["one two three four"] * 20)
    # Made-up junk: symbols after every word.
    junk = " ".join(f"{w}###$$$%%%&&&***" for w in prose(77, 120).split())
    docs = table(spark, [*good, (100, repeated), (101, junk), *[(200 + k, t) for k, (_, t) in enumerate(odd_texts())]])
    docs = docs.selectExpr("*", "1 as n_words", "2 as characters", "3 as kept")
    rows = {r.row.doc_id: r for r in quality.judged(docs, ["doc_id"]).collect()}
    assert all(rows[i].kept for i, _ in good)
    assert (rows[100].n_words, rows[100].n_dup_lines, rows[100].n_repeat_words, rows[100].base_failed) == (80, 19, 80, True)
    assert not rows[101].base_failed and not rows[101].kept and rows[101].n_symbols == 120 * 15
    assert all(rows[200 + k].n_words == 0 and rows[200 + k].base_failed for k in range(3))
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {i for i, _ in good}
    assert quality.judged(docs.limit(0), ["doc_id"]).count() == 0


def test_every_language_has_its_own_common_words(spark):
    # Two made-up languages: in each text ten small words stand between rare ones.
    draw = random.Random(5)
    letters = {"xa": "abcde", None: "стуфх"}
    small = {lang: ["".join(draw.choices(own, k=3)) for _ in range(10)] for lang, own in letters.items()}

    def text(lang, k):
        return " ".join(draw.choice(small[lang]) if n % 2 else "".join(draw.choices(letters[lang], k=9)) for n in range(k))

    rows = [(i, text(lang, 400), lang) for i, lang in enumerate(["xa", None] * 30)]
    # Of all common words this text has one only.
    odd = " ".join("".join(draw.choices("abcde", k=9)) if n % 9 else small["xa"][0] for n in range(400))
    rows += [(100, odd, "xa"), (101, None, "xa"), (102, "12 34", "xb"), (103, "1 2 " * 9, None)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, lang string, listed string")
    listed = {row.language: row.listed for row in quality.common_words(docs).collect()}
    assert set(listed) == {"xa", None} and all(set(small[lang]) <= set(words) and len(words) == 12 for lang, words in listed.items())
    kept = {row.row.doc_id: row.kept for row in quality.judged(docs, ["doc_id"]).collect()}
    assert {doc_id for doc_id, good in kept.items() if good} == set(range(60)) and len(kept) == len(rows)


def test_distance_of_histograms(spark):
    row = spark.sql("select array(1L, 1L) a, array(2L, 2L) b, array(3L, 0L) c, array(0L, 5L) d, array(0L, 0L) e")
    same, apart, none = row.select(*(quality.shannon_distance(*pair) for pair in (("a", "b"), ("c", "d"), ("a", "e")))).first()
    assert same == 0 and abs(apart - 1) < 1e-12 and none is None


def test_secrets_are_told_apart_by_their_owners(spark):
    # Made-up credentials for the test.
    copied, own, key = "examplepass12345", "Zq7rT4kk9LmN2xWv", "AKIA" + "Z9" * 8
    rows = [(i, f'é password = "{copied}" end', "en", f"site{i}", 0) for i in range(4)]
    rows += [(10, f"Token:{own} and {key}, token=short password=x", "en", "site1", 0), (11, "ab" * 16, "en", None, 0), (12, None, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("spans", F.lit(1))
    found = {r.row.doc_id: r for r in secret_scan.scanned(docs, ["doc_id"]).collect()}
    assert [(s.kind, s.start, s.end) for s in found[0].example] == [("assign", 2, 2 + len(f'password = "{copied}'))] and not found[0].live
    assert [(s.kind, s.start, s.end) for s in found[10].live] == [("assign", 0, 22), ("access", 27, 47)]
    assert [s.kind for s in found[11].live] == ["hex"] and not found[12].base
    clean = {r.doc_id: r.text for r in secret_scan.without_live_secrets(docs).collect()}
    assert clean[10] == "[secret] and [secret], token=short password=x" and clean[0] == rows[0][1]
    assert clean[11] == "[secret]" and clean[12] is None
    assert secret_scan.without_live_secrets(docs.limit(0)).columns == docs.columns


def test_a_secret_that_one_owner_repeats_stays_live(spark):
    # Made-up credentials for the test.
    own, shared = "Zq7rT4kk9LmN2xWvB5cD8fGh", "Hn3pQ8ss5VbK7yUwJ6tR2mXe"
    texts = [(i, f"see {own} here", "en", "site1", 0) for i in range(30)]
    texts += [(100 + i, f"see {shared} here", "en", f"site{i % 2}", 0) for i in range(30)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string, n_chars long")
    clean = {r.doc_id: r.text for r in secret_scan.without_live_secrets(docs).collect()}
    assert all(clean[i] == "see [secret] here" and clean[100 + i] == f"see {shared} here" for i in range(30))


def spans_by_search(text):
    """What the base patterns find, by plain searches."""
    assigned = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [("assign", assigned, 2, 8), ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    return sorted(
        (m.start(), rank, m.end(), kind)
        for rank, (kind, pattern, group, least) in enumerate(kinds) for m in re.finditer(pattern, text) if len(m[group]) >= least
    )


def test_long_lists_of_secrets_equal_a_plain_search(spark):
    # Made-up credentials for the test: assigned values that overlap hexadecimal ones, between other words.
    draw = random.Random(3)

    def part():
        value = hashlib.sha256(draw.randbytes(8)).hexdigest()
        return draw.choice([value[:40], f"password = {value[:33]}", f"Token:{value[:5]}", f"AKIA{value[:14].upper()}", f"aB3{value[:25]}-Z", "é😀"])

    texts = [" ".join(part() for _ in range(n)) for n in (0, 1, 255, 256, 257, 900)]
    docs = table(spark, list(enumerate(texts)))
    for row in secret_scan.scanned(docs, ["doc_id"]).collect():
        assert [(s.start, s.rank, s.end, s.kind) for s in row.base] == spans_by_search(texts[row.row.doc_id])
        assert all(own.end <= s.start or s.end <= own.start for own in row.live if own.kind == "owned" for s in row.base)
    live = {r.row.doc_id: r.live for r in secret_scan.scanned(docs, ["doc_id"]).collect()}
    for row in secret_scan.without_live_secrets(docs).collect():
        text, at, expected = texts[row.doc_id], 0, []
        for span in live[row.doc_id]:
            expected += [text[at : span.start], "[secret]"] if span.start >= at else []
            at = max(at, span.end)
        assert row.text == "".join(expected) + text[at:]


def test_shards_hold_every_row_and_grow_into_the_new_one_only(spark):
    docs = table(spark, [*odd_texts(), *[(i, "same text") for i in range(100, 1000)]])
    rows = sharding.shuffled_shards(docs, shards=4, bucket_bytes=4000).collect()
    assert sorted((r.row.doc_id or 0, zlib.crc32((r.row.text or "").encode())) for r in rows) == sorted(
        (r.doc_id or 0, zlib.crc32((r.text or "").encode())) for r in docs.collect()
    )
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    ids = spark.range(2000)
    moved = ids.select(sharding.shard_of(F.col("id"), 4).alias("a"), sharding.shard_of(F.col("id"), 5).alias("b")).where("a <> b")
    assert {r.b for r in moved.collect()} == {4} and 250 < moved.count() < 550


def test_benchmark_copies_survive_edits(spark):
    items = [(i, prose(500 + i, 40)) for i in range(5)] + [(8, None), (9, "two words"), (0, prose(500, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = " ".join(w if k % 8 else "changed" for k, w in enumerate(items[1][1].split()) if k % 13 != 5)
    docs = table(spark, [(1, f"{prose(1, 300)} {items[0][1]} {prose(2, 90)}"), (2, f"{prose(3, 50)} {edited}"), (3, prose(4, 500)), *[(50, t) for _, t in odd_texts()]])
    assert sorted((r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()) == [(1, 0), (2, 1)]
    assert {r.doc_id for r in decontamination.uncontaminated(docs, benchmark).collect()} == {3, 50}
    assert decontamination.uncontaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == decontamination.leaks(docs.limit(0), benchmark).count() == 0


def test_many_edited_copies_do_not_hide_each_other(spark):
    item = prose(700, 40)
    edited = [" ".join(w if k % 4 != 3 else f"other{i}x{k}" for k, w in enumerate(item.split())) for i in range(12)]
    docs = table(spark, [(0, item), *[(1 + i, f"{prose(800 + i, 60)} {text} {prose(900 + i, 60)}") for i, text in enumerate(edited)], (50, prose(5, 200))])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in decontamination.uncontaminated(docs, benchmark).collect()] == [50]


def test_copies_match_an_alignment_of_all_texts_with_all_items(spark, monkeypatch):
    items = [(i, prose(600 + i, 12 + 6 * i)) for i in range(12)]
    phrase = "the river and the stone"
    items = [(i, f"{phrase} {text}") for i, text in items]
    texts = []
    for k in range(120):
        copy = [w if (k * 7 + at * 5) % 11 >= k % 5 else f"new{at}" for at, w in enumerate(items[k % 12][1].split())]
        texts.append((k, f"{prose(k, 40)} {' '.join(copy) if k % 3 else phrase} {prose(k + 300, 50)}"))
    expected = set()
    for doc, text in texts:
        for item, passage in items:
            words, own = word_hashes(text.encode()), word_hashes(passage.encode())
            if (score := decontamination.align(words[None, :], own)[0]) >= decontamination.MIN_SCORE:
                expected.add((doc, item, round(float(score), 6)))
    docs, benchmark = table(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    # One block, and about six, each with a pass of its own.
    for size in (decontamination.BLOCK_BYTES, 600):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        rows = decontamination.leaks(docs, benchmark).collect()
        assert {(r.doc_id, r.item_id, round(r.score, 6)) for r in rows} == expected and len(expected) > 60
        assert {r.doc_id for r in decontamination.uncontaminated(docs, benchmark).collect()} == {k for k, _ in texts} - {e[0] for e in expected}


def test_common_phrases_are_no_seeds():
    items = [(i, word_hashes(f"one two three four {prose(i, 30)}".encode())) for i in range(3)]
    every = decontamination.seed_index(items)
    phrase = word_hashes(f"{prose(50, 20)} one two three four {prose(51, 20)}".encode())
    lone = decontamination.lone_grams(phrase, every)
    assert len(lone) == 2 and not len(decontamination.lone_grams(items[1][1], every))
    rare = decontamination.seed_index(items, dict.fromkeys(lone.astype(np.int64).tolist(), 90), 5)
    assert len(rare.hashes) == len(every.hashes) - 6 and not np.isin(lone, rare.hashes).any()


def test_alignment_scores():
    item = np.arange(1, 11, dtype=np.uint64)
    gap = np.concatenate([item[:5], np.array([99], np.uint64), item[5:], np.zeros(3, np.uint64)])
    exact = np.concatenate([np.zeros(4, np.uint64), item])
    assert decontamination.align(exact[None, :], item)[0] == 1
    assert decontamination.align(gap[None, :], item)[0] == 0.95


def test_toxicity_on_held_out_documents(spark):
    # Made-up marker words stand for insults.
    texts = [(i, f"{prose(i, 60)} {'grumblefoot' if i % 3 == 0 else 'pleasant'} {prose(i + 5000, 20)}") for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(table(spark, [*texts, (None, None), (2000, "")]), labels).collect()
    held = [r for r in rows if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows if r.doc_id is not None)
    assert len(held) > 150 and sum(r.predicted == int(r.doc_id % 3 == 0) for r in held if r.doc_id < 900) >= 0.97 * (len(held) - 1)
    unlabelled = toxicity.toxicity_scores(table(spark, texts[:5]), labels.limit(0)).collect()
    assert all(r.predicted == 0 and 0 < r.score < 0.3 for r in unlabelled)
