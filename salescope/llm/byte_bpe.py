"""Byte-level BPE through a sentencepiece model that is written straight from a rank file.

Every byte stands for one character, so each ranked byte sequence is a piece of text. The
model lists these pieces with their negative rank as score: sentencepiece then merges the
same neighbours, in the same order, as byte-pair encoding by rank. Nothing is normalised
or trained. Texts are first split by the tokenizer's pattern and every part is encoded on
its own; decoding maps pieces back to bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.tables import corpus_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# The public split pattern of these vocabularies, with white space named as a property.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Byte b stands for the character 0x100 + b.
_FIRST_CHARACTER = 0x100
_TO_CHARACTERS = {byte: _FIRST_CHARACTER + byte for byte in range(256)}
_TO_BYTES = {character: byte for byte, character in _TO_CHARACTERS.items()}
_LOOSE_SPACE = regex.compile(r" (?:\s|$)")
# No UTF-8 text has this byte, so it can mark where a text is cut.
_CUT = b"\xff"
_CUT_CHARACTER = chr(_TO_CHARACTERS[0xFF])
_CHARACTERS_PER_ROUND = 16_000_000
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes(out) + bytes([value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a number, a 32-bit float or a length-prefixed value."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _lists(rows: list[list], kind: pa.DataType) -> pa.ListArray:
    """An Arrow array of lists, from lists of values."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(chain.from_iterable(rows), kind))


def build_model(ranks: dict[bytes, int]) -> bytes:
    """The sentencepiece model of a vocabulary whose ranks run from 0 without gaps."""
    pieces = sorted(ranks, key=ranks.__getitem__)
    if [ranks[piece] for piece in pieces] != list(range(len(pieces))):
        raise ValueError("ranks must run from 0 without gaps")
    model = bytearray()
    for rank, piece in enumerate(pieces):
        text = piece.decode("latin-1").translate(_TO_CHARACTERS).encode()
        model += _field(1, _field(1, text) + _field(2, float(-rank)) + _field(3, _NORMAL))
    model += _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN))
    trainer = _field(3, _BPE) + _field(4, len(pieces) + 1) + _field(40, len(pieces))
    # No beginning, end or padding piece: -1 as a 64-bit number.
    trainer += b"".join(_field(number, (1 << 64) - 1) for number in (41, 42, 43))
    # Identity: no added prefix, white space neither removed nor escaped.
    normalizer = _field(1, b"identity") + b"".join(_field(number, 0) for number in (3, 4, 5))
    return bytes(model + _field(2, trainer) + _field(3, normalizer))


class ByteBpe:
    """Encodes texts to ranks and decodes ranks to bytes with a model of :func:`build_model`."""

    def __init__(self, model: bytes):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        texts = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size() - 1)]
        self._bytes = pa.array([text.translate(_TO_BYTES).encode("latin-1") for text in texts], pa.binary())
        self._split = regex.compile(SPLIT_PATTERN).findall
        if any(ids != [i] for i, ids in enumerate(self._pieces.encode(texts, num_threads=1))):
            raise ValueError("the vocabulary has pieces that no merges build")

    def _cut(self, text: str) -> bytes:
        """The UTF-8 bytes of a text with ``_CUT`` at places where the pattern splits it.

        The pattern always splits before a space that no white space follows. So texts where
        each space is one are cut there only, and the pattern is left to their different words.
        """
        if _LOOSE_SPACE.search(text):
            return _CUT.join([part.encode() for part in self._split(text)])
        return text.encode().replace(b" ", _CUT + b" ")

    def _part_ids(self, parts: pa.Array) -> pa.ListArray:
        """The ids of each part."""
        if not len(parts):
            return pa.array([], pa.list_(pa.uint32()))
        joined = np.frombuffer(_CUT.join(parts.cast(pa.binary()).to_pylist()), np.uint8)
        characters = (joined.astype("<u2") + _FIRST_CHARACTER).tobytes().decode("utf-16-le")
        return _lists(self._pieces.encode(characters.split(_CUT_CHARACTER), num_threads=1), pa.uint32())

    def _encode_some(self, texts: list[str]) -> Iterator[bytes]:
        """Every different word is split once, and every different part of these is encoded once."""
        words = pc.split_pattern(pa.array(map(self._cut, texts), pa.binary()), pattern=_CUT)
        places = words.flatten().dictionary_encode()
        different = places.dictionary.cast(pa.string()).to_pylist()
        split = _lists([[word] if word.lstrip(" ").isalpha() else self._split(word) for word in different], pa.string())
        parts = split.values.dictionary_encode()
        ids = self._part_ids(parts.dictionary).take(parts.indices)
        word_ids = pa.ListArray.from_arrays(ids.offsets.take(split.offsets), ids.values).take(places.indices)
        ends = word_ids.offsets.take(words.offsets).to_pylist()
        data = word_ids.values.to_numpy()
        yield from (data[begin:end].astype("<u4").tobytes() for begin, end in pairwise(ends))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers.

        Texts are taken some megabytes at a time, to encode the words they share only once.
        """
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size > _CHARACTERS_PER_ROUND:
                yield from self._encode_some(some)
                some, size = [], 0
        yield from self._encode_some(some)

    def decode_all(self, rows: Sequence[bytes]) -> list[bytes]:
        """The bytes that the token ids of each row stand for."""
        offsets = np.cumsum([0, *map(len, rows)]) // 4
        tokens = self._bytes.take(pa.array(np.frombuffer(b"".join(rows), "<u4")))
        return pc.binary_join(pa.ListArray.from_arrays(offsets.astype(np.int32), tokens), b"").to_pylist()

    def decode(self, ids: bytes) -> bytes:
        return self.decode_all([ids])[0]


@lru_cache(maxsize=2)
def tokenizer(model: bytes) -> ByteBpe:
    """The tokenizer of a model, built once per Python worker."""
    return ByteBpe(model)


def token_ids(spark: SparkSession, text: str | Column, vocabulary: str | None = None) -> Column:
    """Token ids of a text column, as bytes of little-endian 32-bit integers; null gives none.

    The vocabulary is read where the job starts and sent to the tasks as one model of about
    a megabyte.
    """
    model = spark.sparkContext.broadcast(build_model(read_ranks(vocabulary or vocabulary_path())))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(tokenizer(model.value).encode(texts.fillna("")), texts.index, object)

    return encode(text)


def decoded_bytes(spark: SparkSession, ids: str | Column, vocabulary: str | None = None) -> Column:
    """The UTF-8 bytes that token ids stand for."""
    model = spark.sparkContext.broadcast(build_model(read_ranks(vocabulary or vocabulary_path())))

    @F.pandas_udf("binary")
    def decode(tokens: pd.Series) -> pd.Series:
        return pd.Series(tokenizer(model.value).decode_all(tokens), tokens.index, object)

    return decode(ids)


def encoded_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encodes and decodes every row: ``doc_id, n_tokens``, digests of ids and decoded text, and ``ids``.

    ``ids`` are bytes of little-endian unsigned 32-bit integers. A null or empty text has no tokens. Repeated rows stay repeated; other columns are ignored.
    """
    spark = documents.sparkSession
    encoded = documents.select("doc_id", token_ids(spark, F.col("text").cast("string"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded_bytes(spark, "ids", vocabulary), 256).alias("decoded_sha256"),
        "ids",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document of the corpus."""
    return encoded_documents(corpus_table(spark, data_dir, "documents")).drop("ids")
