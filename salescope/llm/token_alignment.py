"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut the same bytes. Wherever both end a token at the same byte, the text
can be cut for both; the tokens between two cuts form a group, and every token of the first
tokenizer is linked with every token of the second in its group. Counted over a corpus, the
links show which entries of the two vocabularies stand for each other.

The texts of a batch are walked at the same time: one NumPy vector holds the place in every
text, and a step moves all of them on, emits cuts and links, and drops the texts that are done.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.tables import corpus_table, saved
from salescope.llm.tokens import PLAIN_SPLIT_PATTERN

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# Texts are aligned in batches of about this many characters.
BATCH_CHARACTERS = 2_000_000
# A long text is walked from several places at once, about this many tokens apart.
STRIDE = 1024
# Larger groups list each pair of ids once, with its number of links.
LISTED_LINKS = 4096
# Words that a worker remembers with their tokens; the memory is emptied when full.
REMEMBERED_WORDS = 400_000
REMEMBERED_CHARACTERS = 64
# This many pairs, the most frequent ones, are sent to all tasks; the others are joined.
SHARED_PAIRS = 1_000_000

_LOOSE_SPACE = regex.compile(r" (?:\s|$)")


def _starts(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths start when they follow each other, and the end of all."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every run, one run after the other."""
    before = _starts(lengths)
    return np.arange(before[-1]) + np.repeat(starts - before[:-1], lengths)


class TokenPair:
    """The two tokenizers, and the tokens of the words seen so far.

    Both cut before a space that no white space follows, so words are encoded once and then
    looked up. A text with other white space around its spaces counts as one long word.
    """

    def __init__(self, byte_level: str, piece_model: bytes):
        self._second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        # Byte-level entries write printable bytes as themselves and the others, in order, from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = (b for b in range(256) if b not in printable)
        byte_of = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
        vocabulary = json.loads(byte_level)
        special = {entry["content"] for entry in vocabulary["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, entry)): i for entry, i in vocabulary["model"]["vocab"].items() if entry not in special}
        # Merged entries are numbered in the order of their merges, so that ids serve as ranks.
        self._first = tiktoken.Encoding("byte-level", pat_str=PLAIN_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._first_bytes = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            self._first_bytes[i] = entry
        pieces = range(self._second.get_piece_size())
        self._second_bytes = [
            bytes([int(self._second.id_to_piece(i)[3:-1], 16)]) if self._second.is_byte(i) else self._second.id_to_piece(i).replace("▁", " ").encode()
            for i in pieces
        ]
        self.first_lengths = np.array([len(b) for b in self._first_bytes])
        self.second_lengths = np.array([len(b) for b in self._second_bytes])
        if len(self._first_bytes) * len(self._second_bytes) > 1 << 32:
            raise ValueError("a pair of ids does not fit in 32 bits")
        first, second = map(str, range(len(self._first_bytes))), map(str, range(len(self._second_bytes)))
        self.names = [name + end for name in first for end in ",|"] + [name + end for name in second for end in ",;"]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._agree = np.zeros(0, bool)
        # For each tokenizer the ids of all remembered words, and where those of each word start.
        self._ids = [np.zeros(0, np.int32)] * 2
        self._starts = [np.zeros(1, np.int64)] * 2

    def _learn(self, words: list[str]) -> None:
        spaced = [f" {word}" for word in words]
        first = list(map(self._first.encode_ordinary, spaced))
        second = self._second.encode(words, num_threads=1)
        one, other = self._first_bytes.__getitem__, self._second_bytes.__getitem__
        agree = [True] * len(words)
        if not "".join(spaced).encode() == b"".join(map(one, chain.from_iterable(first))) == b"".join(map(other, chain.from_iterable(second))):
            agree = [text.encode() == b"".join(map(one, a)) == b"".join(map(other, b)) for text, a, b in zip(spaced, first, second)]
        self._known.update(zip(words, range(len(self._agree), len(self._agree) + len(words))))
        self._agree = np.append(self._agree, np.array(agree, bool))
        for side, ids in enumerate((first, second)):
            self._ids[side] = np.append(self._ids[side], np.fromiter(chain.from_iterable(ids), np.int32))
            ends = self._starts[side][-1] + np.cumsum([len(own) for own in ids], dtype=np.int64)
            self._starts[side] = np.append(self._starts[side], ends)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each tokenizer the ids of all texts, and the number of ids of each text.

        Null and empty texts have none, nor has a text whose bytes a tokenizer changes.
        """
        words = [([text] if _LOOSE_SPACE.search(f" {text}") else text.split(" ")) if text else [] for text in texts]
        if len(self._agree) > REMEMBERED_WORDS:
            self._forget()
        new = list(set(filterfalse(self._known.__contains__, chain.from_iterable(words))))
        self._learn(new)
        counts = np.array([len(cut) for cut in words])
        owner = np.repeat(np.arange(len(texts)), counts)
        places = np.fromiter(map(self._known.__getitem__, chain.from_iterable(words)), np.int64, len(owner))
        changed = np.zeros(len(texts), bool)
        changed[owner[~self._agree[places]]] = True
        places, owner = places[~changed[owner]], owner[~changed[owner]]
        ids, sizes = [], []
        for own, starts in zip(self._ids, self._starts):
            lengths = starts[places + 1] - starts[places]
            ids.append(own[_runs(starts[places], lengths)])
            sizes.append(np.bincount(owner, lengths, len(texts)).astype(np.int64))
        long = [word for word in new if len(word) > REMEMBERED_CHARACTERS]
        for word in long:
            del self._known[word]
        if sum(map(len, long)) > BATCH_CHARACTERS // 10:
            self._forget()
        return ids, sizes


def _lanes(first_ends: np.ndarray, second_ends: np.ndarray, first_starts: np.ndarray, second_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the walk starts in both token lists: at every text, and at some cuts within long ones."""
    sizes = np.diff(first_starts)
    extra = sizes // STRIDE
    tries = np.repeat(first_starts[:-1], extra) + STRIDE * (_runs(np.zeros(len(extra), np.int64), extra) + 1)
    near = np.minimum(tries[:, None] + np.arange(32), len(first_ends)) - 1
    at = np.minimum(np.searchsorted(second_ends, first_ends[near]), len(second_ends) - 1)
    shared = second_ends[at] == first_ends[near]
    found, column = shared.any(axis=1), shared.argmax(axis=1)
    rows = np.flatnonzero(found)
    a = np.concatenate([first_starts[:-1], near[rows, column[rows]] + 1])
    b = np.concatenate([second_starts[:-1], at[rows, column[rows]] + 1])
    keep = np.unique(a, return_index=True)[1]
    keep = keep[a[keep] < len(first_ends)]
    return a[keep], b[keep]


def walk(first_ends: np.ndarray, second_ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Walks all texts in step from the tokens ``a`` and ``b``; each walk ends where the next begins.

    Returns the cuts, as the first token after each in both lists, the links, as places in
    both lists, and the groups too large to list: their first and last tokens.
    """
    stop = np.append(a[1:], len(first_ends))
    group_a, group_b = a.copy(), b.copy()
    cuts, links, large = [], [], []
    while len(a):
        end_a, end_b = first_ends[a], second_ends[b]
        on_a, on_b = end_a <= end_b, end_b <= end_a
        a, b = a + on_a, b + on_b
        cut = np.flatnonzero(on_a & on_b)
        if len(cut):
            to_a, to_b, from_a, from_b = a[cut], b[cut], group_a[cut], group_b[cut]
            cuts.append((to_a, to_b))
            wide = to_b - from_b
            count = (to_a - from_a) * wide
            if count.max() > LISTED_LINKS:
                big = count > LISTED_LINKS
                large += zip(from_a[big].tolist(), to_a[big].tolist(), from_b[big].tolist(), to_b[big].tolist())
                count = np.where(big, 0, count)
            owner = np.repeat(np.arange(len(cut)), count)
            place = _runs(np.zeros(len(cut), np.int64), count)
            links.append((from_a[owner] + place // wide[owner], from_b[owner] + place % wide[owner]))
            group_a[cut], group_b[cut] = to_a, to_b
        going = a < stop
        if not going.all():
            a, b, stop, group_a, group_b = a[going], b[going], stop[going], group_a[going], group_b[going]
    none = np.zeros(0, np.int64)
    joined = [np.concatenate([none, *part]) for pairs in (cuts, links) for part in (zip(*pairs) if pairs else ((), ()))]
    return *joined, large


def _align(pair: TokenPair, texts: list[str | None]) -> dict[str, list]:
    """One entry per text: numbers of tokens, groups and links, the groups as text, and the linked ids."""
    (first, second), (first_sizes, second_sizes) = pair.encode(texts)
    first_starts, second_starts = _starts(first_sizes), _starts(second_sizes)
    first_ends, second_ends = np.cumsum(pair.first_lengths[first]), np.cumsum(pair.second_lengths[second])
    n = len(texts)
    if len(first):
        a, b = _lanes(first_ends, second_ends, first_starts, second_starts)
        cut_a, cut_b, link_a, link_b, large = walk(first_ends, second_ends, a, b)
    else:
        cut_a = cut_b = link_a = link_b = np.zeros(0, np.int64)
        large = []
    cut_a, cut_b = np.sort(cut_a), np.sort(cut_b)
    text_of_cut = np.searchsorted(first_starts, cut_a - 1, "right") - 1

    # A linked pair of ids, below the number of its text; equal pairs of a text are counted.
    wide = len(pair.second_lengths)
    text_of_link = np.searchsorted(first_starts, link_a, "right") - 1
    keys, times = np.unique(text_of_link << 32 | first[link_a].astype(np.int64) * wide + second[link_b], return_counts=True)
    if large:
        keys, times = [keys], [times]
        for from_a, to_a, from_b, to_b in large:
            ids_a, count_a = np.unique(first[from_a:to_a].astype(np.int64), return_counts=True)
            ids_b, count_b = np.unique(second[from_b:to_b], return_counts=True)
            text = np.searchsorted(first_starts, from_a, "right") - 1
            keys.append((text << 32 | ids_a[:, None] * wide + ids_b).ravel())
            times.append((count_a[:, None] * count_b).ravel())
        keys, at = np.unique(np.concatenate(keys), return_inverse=True)
        times = np.bincount(at, np.concatenate(times)).astype(np.int64)
    edges = np.searchsorted(keys, np.arange(n + 1) << 32).tolist()
    link_sums = _starts(times)[edges]
    linked, times = keys.astype("<u4"), times.astype("<u4")

    # Group by group, the tokens of the first list stand before those of the second.
    last_a, last_b = np.zeros(len(first), np.int64), np.zeros(len(second), np.int64)
    last_a[cut_a - 1] = last_b[cut_b - 1] = 1
    group_of_a, group_of_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    written = np.zeros(len(first) + len(second), np.int64)
    written[np.arange(len(first)) + np.append(0, cut_b)[group_of_a]] = first * 2 + last_a
    written[np.arange(len(second)) + np.append(cut_a, 0)[group_of_b]] = 2 * len(pair.first_lengths) + second * 2 + last_b
    ends = (first_starts + second_starts).tolist()
    name = pair.names.__getitem__
    return {
        "n_a": first_sizes, "n_b": second_sizes,
        "n_groups": np.bincount(text_of_cut, minlength=n),
        "n_links": np.diff(link_sums),
        "groups": ["".join(map(name, written[start:end].tolist()))[:-1] for start, end in zip(ends, ends[1:])],
        "pairs": [linked[start:end].tobytes() for start, end in zip(edges, edges[1:])],
        "times": [times[start:end].tobytes() for start, end in zip(edges, edges[1:])],
    }


@lru_cache(maxsize=1)
def _token_pair(byte_level: str, piece_model: bytes) -> TokenPair:
    return TokenPair(byte_level, piece_model)


def _batches(ids: list, texts: Iterable[str | None]) -> Iterator[tuple[list, list[str | None]]]:
    some, size, start = [], 0, 0
    for text in texts:
        some.append(text)
        size += len(text or "")
        if size > BATCH_CHARACTERS:
            yield ids[start : start + len(some)], some
            some, size, start = [], 0, start + len(some)
    if some:
        yield ids[start:], some


def aligned_tokens(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Per row: ``doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times``.

    ``groups`` lists the ids of both tokenizers group by group, as ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` are the linked ids as 32-bit numbers, the first id times the size of the second
    vocabulary plus the second id; ``times`` says how often each is linked. Null and empty
    texts, and texts whose bytes a tokenizer changes, have no tokens: zeros and empty values.
    Repeated rows stay repeated; other columns are ignored.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as entries, open(os.path.join(folder, PIECE_FILE), "rb") as model:
        files = documents.sparkSession.sparkContext.broadcast((entries.read(), model.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _token_pair(*files.value)
        for batch in batches:
            for ids, texts in _batches(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                columns = {"doc_id": pa.array(ids, pa.int64())} | {name: pa.array(values) for name, values in _align(pair, texts).items()}
                yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, documents, best)``: how many rows link the ids, and whether no pair of the same first id has more.

    Each task counts its own rows first, so a pair that all texts hold arrives as a few rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, waiting, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

        def table(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"pair": pa.array(pairs), "documents": pa.array(counts)})

        def added() -> tuple[np.ndarray, np.ndarray]:
            new, times = np.unique(np.concatenate([np.zeros(0, "<u4"), *waiting]), return_counts=True)
            both, at = np.unique(np.concatenate([pairs, new.astype(np.int64)]), return_inverse=True)
            return both, np.bincount(at, np.concatenate([counts, times]), len(both)).astype(np.int64)

        for batch in batches:
            for data in batch.column(0).to_pylist():
                waiting.append(np.frombuffer(data, "<u4"))
                size += len(waiting[-1])
                if size > 4_000_000:
                    pairs, counts = added()
                    waiting, size = [], 0
                    if len(pairs) > 4_000_000:
                        yield table(pairs, counts)
                        pairs, counts = pairs[:0], counts[:0]
        yield table(*added())

    return aligned.select("pairs").mapInArrow(count, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents"))


def best_pairs(counts: DataFrame, first_id: Column) -> DataFrame:
    """``counts`` with ``best``: whether no other pair of the same first id stands in more documents."""
    keyed = counts.withColumn("first", first_id)
    most = keyed.groupBy("first").agg(F.max("documents").alias("most"))
    return keyed.join(most, "first").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def scored_alignments(documents: DataFrame, folder: str | None = None, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """:func:`aligned_tokens` with ``n_best`` and ``count_sum``, and ``groups`` as SHA-256.

    The count of a pair of ids is the number of rows that link them. ``count_sum`` adds the
    counts of all links of a row; ``n_best`` counts the links whose count is the highest of
    their first id. The most frequent pairs, at most ``shared_pairs``, are looked up in every
    task. All others are rare, so their rows are joined without a hot key.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    wide = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE)).get_piece_size()
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    aligned = saved(aligned_tokens(documents, folder).withColumn("groups_sha256", digest).drop("groups"), "aligned")
    counts = saved(best_pairs(saved(pair_counts(aligned), "pair-documents"), F.floor(F.col("pair") / wide)), "pair-counts")
    top = counts.orderBy(F.desc("documents"), "pair").limit(shared_pairs).toArrow().sort_by("pair")
    shared = documents.sparkSession.sparkContext.broadcast(
        tuple(top[name].to_numpy() for name in ("pair", "documents", "best"))
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, documents_of, best_of = shared.value
        for batch in batches:
            rest, sums = [], []
            for data, often in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist()):
                pairs, times = np.frombuffer(data, "<u4").astype(np.int64), np.frombuffer(often, "<u4").astype(np.int64)
                at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
                known = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
                at, found = at[known], times[known]
                sums.append((int(found[best_of[at]].sum()), int((found * documents_of[at]).sum())))
                rest.append([{"pair": p, "times": t} for p, t in zip(pairs[~known].tolist(), times[~known].tolist())])
            best, total = zip(*sums) if sums else ((), ())
            kept = batch.drop_columns(["pairs", "times"])
            rest_type = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(best, pa.int64()), pa.array(total, pa.int64()), pa.array(rest, rest_type)],
                names=[*kept.schema.names, "n_best", "count_sum", "rest"],
            )

    columns = "number long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    numbered = aligned.withColumn("number", F.monotonically_increasing_id()).select(*(c.split()[0] for c in columns.split(", ")), "pairs", "times")
    known = saved(numbered.mapInArrow(look_up, f"{columns}, n_best long, count_sum long, rest array<struct<pair: bigint, times: bigint>>"), "known-pairs")
    rare = (
        known.where(F.size("rest") > 0)
        .select("number", F.explode("rest").alias("link"))
        .select("number", "link.*")
        .join(counts, "pair")
        .groupBy("number")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("documents")).alias("more_sum"))
    )
    return known.drop("rest").join(rare, "number", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of both vocabularies fit together in every document of the corpus."""
    return scored_alignments(corpus_table(spark, data_dir, "documents"))
