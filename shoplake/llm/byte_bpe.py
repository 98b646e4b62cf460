"""Byte-level byte-pair encoding and decoding through a sentencepiece model.

The model is not trained but written down from a file of ranks.  Every byte of
a token becomes one letter, a token's score is its negative rank, and texts are
not normalised.  The library then merges the best-scored pair first, which is
the pair of least rank, as byte-pair encoding asks.
"""

from __future__ import annotations

import re
import struct
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shoplake.llm.tokens import SPLIT, WordEncoder, read_ranks

#: Bytes are written as the letters from here on, none of which is white space.
FIRST_LETTER = 0x100
#: Words whose ids a Python worker remembers; a million take about 160 MB.
REMEMBERED = 1_000_000
_LETTERS = {b: FIRST_LETTER + b for b in range(256)}


def _letters(data: bytes) -> str:
    return data.decode("latin-1").translate(_LETTERS)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, a whole number or a 32-bit float."""
    def varint(n: int) -> bytes:
        return bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def model_of(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose piece ``i`` is ``tokens[i]``; the unknown piece comes last."""
    unknown, pair_merging = 2, 2
    pieces = [_field(1, _field(1, _letters(t).encode()) + _field(2, -float(i))) for i, t in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, pair_merging) + _field(4, len(pieces)) + _field(40, len(tokens))
    as_is = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, as_is)


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    split_text = regex.compile(SPLIT).findall
    one_word = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
    model = sentencepiece.SentencePieceProcessor(model_proto=model_of(read_ranks(path)))

    def encode(texts: list[str]) -> list[bytes]:
        # A word of plain letters, with or without a space before it, is one match of the pattern.
        split = [(t,) if one_word(t) else split_text(t) for t in texts]
        ids = iter(model.encode([_letters(p.encode()) for parts in split for p in parts], num_threads=1))
        return [array("I", next(ids) if len(parts) == 1 else [i for _ in parts for i in next(ids)]).tobytes() for parts in split]

    return WordEncoder(encode, remembered=REMEMBERED)


@lru_cache(maxsize=2)
def _tokens(path: str) -> np.ndarray:
    return np.array(read_ranks(path), object)


def encode(text: Column | str, ranks: str) -> Column:
    """The ids of a text as unsigned 32-bit little-endian numbers; ``ranks`` is a file that every executor can open."""
    @F.arrow_udf(BinaryType())
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array(_encoder(ranks).ids(texts), pa.binary())

    return ids(text)


def decode(ids: Column | str, ranks: str) -> Column:
    """The bytes that ids stand for; null for null."""
    @F.arrow_udf(BinaryType())
    def text(rows: pa.Array) -> pa.Array:
        tokens = _tokens(ranks)
        return pa.array([None if r is None else b"".join(tokens[np.frombuffer(r, "<u4")].tolist()) for r in rows.to_pylist()], pa.binary())

    return text(ids)
