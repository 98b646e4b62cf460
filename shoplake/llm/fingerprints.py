"""Document fingerprints by one-permutation MinHash.

The hashes of a text's five-word shingles are dealt to bins once, and each bin
keeps its least one.  An empty bin copies a filled bin, chosen by a fixed
series of random bins for each bin, which leaves the estimate unbiased and
its variance as low as can be.  Only the lowest bits of each bin are stored.  Two
unlike bins agree on those by chance, for which the likeness is corrected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm import text_arrays as ta
from shoplake.llm.storage import bound_batches, stored

SHINGLE = 5
#: Bins of a fingerprint and bits kept of each; both are powers of two.
BINS, BITS = 256, 4
#: The series of bins that an empty bin tries in turn.
_TRIES = np.random.default_rng(3).integers(0, BINS, (64, BINS))


def _shingles(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and the text each belongs to; one to four words make one shingle."""
    w = ta.words(block)
    h = ta.span_hashes(block.data, w.start, w.end)
    count = np.diff(w.bounds)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    few = [ta.run_hashes(h[w.bounds[i] : w.bounds[i + 1]], int(count[i])) for i in short]
    at = np.flatnonzero(w.text[SHINGLE - 1 :] == w.text[: max(0, len(h) - SHINGLE + 1)])
    return np.concatenate([ta.run_hashes(h, SHINGLE)[at], *few]), np.concatenate([w.text[at], short])


def fingerprints(texts: pa.Array) -> list[bytes]:
    """The packed fingerprint of each text; empty for a text without words."""
    out: list[bytes] = []
    for block in ta.blocks(texts):
        values, text = _shingles(block)
        value_bits = 40
        keys = (text.astype(np.uint64) << ta.U(value_bits)) | (ta.mix(values) >> ta.U(64 - value_bits))
        keys.sort()
        cell = keys >> ta.U(value_bits - BINS.bit_length() + 1)
        first = np.ones(len(keys), bool)
        first[1:] = cell[1:] != cell[:-1]
        cell = cell[first].astype(np.int64)
        bins = np.zeros(len(block) * BINS, np.uint8)
        filled = np.zeros(len(block) * BINS, bool)
        bins[cell] = (keys[first] & ta.U((1 << BITS) - 1)).astype(np.uint8)
        filled[cell] = True
        bins, filled = bins.reshape(-1, BINS), filled.reshape(-1, BINS)
        some = filled.any(axis=1)
        row, column = np.nonzero(~filled & some[:, None])
        tried = 0
        while len(row):
            # After the listed tries each bin goes on to its neighbours, so the search always ends.
            source = _TRIES[tried][column] if tried < len(_TRIES) else (column + tried) % BINS
            found = filled[row, source]
            bins[row[found], column[found]] = bins[row[found], source[found]]
            row, column = row[~found], column[~found]
            tried += 1
        packed = np.zeros((len(block), BINS * BITS // 8), np.uint8)
        for i in range(8 // BITS):
            packed |= bins[:, i :: 8 // BITS] << np.uint8(i * BITS)
        out += [p.tobytes() if s else b"" for p, s in zip(packed, some, strict=True)]
    return out


def likeness(one: bytes, other: bytes) -> float:
    """Estimated share of shingles that two texts have in common, 0 to 1."""
    if not one or not other:
        return float(one == other)
    a, b = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    low = (1 << BITS) - 1
    same = np.mean([np.mean((a >> i & low) == (b >> i & low)) for i in range(0, 8, BITS)])
    chance = 1 / (1 << BITS)
    return float(max(0.0, (same - chance) / (1 - chance)))


def half_replaced(text: str, following: str) -> str:
    """The text with its second half replaced by the start of the following text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_FIELDS = "n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _compared(ids: pa.Array, texts: list[str], following: list[str]) -> list[pa.Array]:
    edited = [half_replaced(a, b) for a, b in zip(texts, following, strict=True)]
    own, changed, after = (fingerprints(pa.array(x, pa.large_string())) for x in (texts, edited, following))
    return [
        ids, pa.array(map(len, texts), pa.int64()), pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
        pa.array(own, pa.binary()), pa.array(changed, pa.binary()),
        pa.array(map(likeness, own, changed), pa.float64()), pa.array(map(likeness, own, after), pa.float64()),
    ]


_NAMES = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text of a sorted partition with the next; pass on the first and last, whose neighbours lie elsewhere."""
    held = None
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            ids, texts = part["id"], [t or "" for t in part["text"].to_pylist()]
            if held is None:
                yield _edge(ids.slice(0, 1), texts[0], 0)
            else:
                ids, texts = pa.concat_arrays([held[0], ids]), [held[1], *texts]
            if len(texts) > 1:
                rows = _compared(ids.slice(0, len(texts) - 1), texts[:-1], texts[1:])
                yield pa.RecordBatch.from_arrays([*rows, pa.nulls(len(rows[0]), pa.string()), pa.nulls(len(rows[0]), pa.int32())],
                                                 [*_NAMES, "text", "edge"])
            held = ids.slice(len(texts) - 1, 1), texts[-1]
    if held is not None:
        yield _edge(*held, 1)


def _edge(key: pa.Array, text: str, edge: int) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
    return pa.RecordBatch.from_arrays([key, *(pa.nulls(1, k) for k in kinds), pa.array([text]), pa.array([edge], pa.int32())],
                                      [*_NAMES, "text", "edge"])


def _joined_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _compared(batch["id"], batch["text"].to_pylist(), batch["following"].to_pylist())
        yield pa.RecordBatch.from_arrays(rows, _NAMES)


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and its version with the second half taken from the next document.

    Documents are ordered by ``id_col``, and the last is followed by the first.
    Returns the id, ``n_chars``, ``edited_sha256``, both fingerprints as hex
    text, and the likeness of the text's fingerprint to that of the edited
    text and of the next document.  A null text counts as empty; texts without
    words have an empty fingerprint and are like each other only.  Rows with
    the same id are ordered by text, those without an id come first.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id", "text").sortWithinPartitions("id", "text")
    done = stored(ordered.mapInArrow(_neighbours, f"id {kind}, {_FIELDS}, text string, edge int"), "fingerprints")
    # Two texts of each partition: the last is followed by the first of the next partition.
    edges = done.where("edge is not null").select("id", "text", "edge")
    along = Window.orderBy("id", "text", "edge")
    following = F.coalesce(F.lead("text").over(along), F.first("text").over(along))
    last = edges.withColumn("following", following).where("edge = 1").select("id", "text", "following")
    every = done.where("edge is null").select(*_NAMES).union(last.mapInArrow(_joined_edges, f"id {kind}, {_FIELDS}"))
    as_hex = {c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")}
    return every.withColumns(as_hex).withColumnRenamed("id", id_col)
