"""Token alignment against a plain comparison of all tokens of each text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from functools import lru_cache

import numpy as np
import sentencepiece
import tokenizers

from salescope.llm import token_alignment
from tests.llm.corpus import odd_texts, prose, table


@lru_cache
def tokenizer_pair() -> tuple[tokenizers.Tokenizer, sentencepiece.SentencePieceProcessor]:
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_LEVEL_FILE))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))


def plain_tokens(text: str | None) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """``(id, end byte)`` of the tokens of both tokenizers, or none where they change the text."""
    first, second = tokenizer_pair()
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    a, b = [], []
    if not text:
        return a, b
    data = f" {text}".encode()
    for token, entry in zip((e := first.encode(f" {text}", add_special_tokens=False)).ids, e.tokens):
        a.append((token, bytes(ord(c) if ord(c) < 256 else rest[ord(c) - 256] for c in entry)))
    for token in second.encode(text):
        piece = second.id_to_piece(token)
        b.append((token, bytes([int(piece[3:5], 16)]) if second.is_byte(token) else piece.replace("▁", " ").encode()))
    if b"".join(t for _, t in a) != data or b"".join(t for _, t in b) != data:
        return [], []
    return tuple([(i, int(end)) for (i, _), end in zip(side, np.cumsum([len(t) for _, t in side]))] for side in (a, b))


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    a, b = plain_tokens(text)
    groups, start = [], 0
    for cut in sorted({end for _, end in a} & {end for _, end in b}):
        groups.append(tuple([i for i, end in side if start < end <= cut] for side in (a, b)))
        start = cut
    return groups


def strange_texts() -> list[str]:
    return [
        "two  spaces and\n\n lines \t end ", " lead", "a▁b", "<|endoftext|> and <s> </s> <0x41>", "\x85\x1c\xa0 x　y", "naïve café 漢字漢字",
        "don't it's WE'LL 12345 3.14", "�​", "\n", " ", "=-" * 700, "word\r\nnext",
    ]


def test_groups_links_and_counts_match_a_plain_comparison(spark):
    texts = [*((100 + k, text) for k, (_, text) in enumerate(odd_texts()) if len(text or "") < 10_000), *enumerate(strange_texts())]
    texts += [(200 + k, prose(k, 30 + 300 * (k % 3))) for k in range(12)]
    groups = {i: plain_groups(text) for i, text in texts}
    counts = Counter(pair for own in groups.values() for pair in {(a, b) for g in own for a in g[0] for b in g[1]})
    most = Counter()
    for (a, _), count in counts.items():
        most[a] = max(most[a], count)
    docs = table(spark, texts).selectExpr("*", "1 as pairs", "2 as number", "'x' as groups")
    # With few shared pairs, most counts take the way of the rare ones.
    for shared in (0, 40, 10**6):
        rows = {r.doc_id: r for r in token_alignment.scored_alignments(docs, shared_pairs=shared).collect()}
        assert len(rows) == len(texts)
        for i, own in groups.items():
            links = [(a, b) for g in own for a in g[0] for b in g[1]]
            written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
            assert tuple(rows[i]) == (
                i, sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(links),
                sum(counts[link] == most[link[0]] for link in links), sum(counts[link] for link in links),
                hashlib.sha256(written.encode()).hexdigest() if own else "",
            )


def test_long_texts_words_and_empty_tables(spark):
    texts = [(1, "x" * 300_000), (2, prose(3, 40_000)), (2, prose(3, 40_000)), (None, "one two"), (4, None)]
    rows = token_alignment.aligned_tokens(table(spark, texts)).collect()
    assert [r.doc_id for r in rows] == [1, 2, 2, None, 4] and rows[1] == rows[2] and rows[4].groups == ""
    for row in rows[:4]:
        sides = [part.split("|") for part in row.groups.split(";")]
        assert len(sides) == row.n_groups and row.n_links == sum((a.count(",") + 1) * (b.count(",") + 1) for a, b in sides)
    assert token_alignment.scored_alignments(table(spark, texts).limit(0)).count() == 0
