"""Encoding whole texts fast by remembering the ids of their words.

Byte-level vocabularies first split a text by a pattern that never joins a
space to the word before it.  So a text can be cut before each single space,
and equal pieces always have equal ids.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable

import pyarrow as pa
import tiktoken

#: Pieces remembered by a Python worker; the memory is emptied when it is full.
REMEMBERED = 250_000
#: A space within a longer run of white space, where a cut could fall.
_INNER_SPACE = re.compile(r" (?=\s)(?<=\s )")
#: Characters that only some libraries take for white space.
_DOUBTFUL = "\x1c\x1d\x1e\x1f\x85\u180e"
#: How a text is split before pairs are merged; white space is meant as Unicode defines it.
SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)


def _whole(text: str) -> bool:
    """Whether a text must be encoded in one piece."""
    return any(c in text for c in _DOUBTFUL) or _INNER_SPACE.search(text) is not None


class WordEncoder:
    """Encodes texts with ``encode``, which turns a list of texts into the bytes of their ids."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED):
        self.encode = encode
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as bytes; a null text counts as empty."""
        pieces, out = [], []
        for text in texts.to_pylist():
            text = text or ""
            if _whole(text):
                pieces.append([text])
                continue
            first, *rest = text.split(" ")
            pieces.append([first, *[" " + x for x in rest]])
        if len(self.known) > self.remembered:
            self.known = {}
        at = 0
        while at < len(pieces):  # a part of the batch at a time, which bounds what is new at once
            to, size = at, 0
            while to < len(pieces) and size < 1_000_000:
                size += len(pieces[to])
                to += 1
            new = list(set().union(*pieces[at:to]).difference(self.known))
            self.known.update(zip(new, self.encode(new), strict=True))
            out += [b"".join(map(self.known.__getitem__, p)) for p in pieces[at:to]]
            at = to
        return out


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), in order of rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, filter(bytes.strip, lines)))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def rank_encoder(path: str) -> WordEncoder:
    """Encode by a rank file, without special tokens, to unsigned 32-bit ids."""
    ranks = {token: rank for rank, token in enumerate(read_ranks(path))}
    one = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return WordEncoder(lambda texts: [array("I", one(t)).tobytes() for t in texts])
