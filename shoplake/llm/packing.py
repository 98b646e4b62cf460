"""Pack documents into training sequences in the order of a space-filling curve.

Each document's hashed word vector is projected to a few dimensions.  The
Hilbert curve through that space gives one number per document, and documents
with close numbers use similar words.  Documents are range-sorted by it and
packed as they lie along the curve, so a sequence holds related texts.

Every partition of the sort packs on its own.  It fills sequences to the brim
and cuts documents where a sequence ends.  What is left at its end goes into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shoplake.llm import text_arrays as ta
from shoplake.llm.storage import bound_batches
from shoplake.llm.tokens import rank_encoder

#: Dimensions of the projection and bits for each; together they fit a long.
DIMENSIONS, BITS = 4, 12
#: A projected value beyond this counts as this.
WIDEST = 0.5


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (a row of whole numbers below ``2 ** bits``) along the Hilbert curve.

    Undoes the curve's rotations from the coarsest to the finest bit, then
    reads the Gray code that is left, one bit of each dimension at a time.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(n):
            high = (x[i] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] = np.where(high, x[0] ^ (bit - 1), x[0] ^ swap)
            x[i] ^= swap if i else 0
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turned = np.where(x[n - 1] & bit, turned ^ (bit - 1), turned)
    x ^= turned
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            place = (place << 1) | ((x[i] >> b) & 1)
    return place


@F.arrow_udf(LongType())
def curve_place(texts: pa.Array) -> pa.Array:
    """Where each text lies on the curve; texts without words lie in the middle of the space."""
    out = []
    for block in ta.blocks(texts):
        w = ta.words(block)
        h = ta.span_hashes(block.data, w.start, w.end)
        count = np.maximum(np.diff(w.bounds), 1)
        points = []
        for d in range(DIMENSIONS):
            sums = np.concatenate([[0], np.cumsum(((h >> ta.U(d)) & ta.U(1)).astype(np.int64) * 2 - 1)])
            mean = (sums[w.bounds[1:]] - sums[w.bounds[:-1]]) / count
            points.append(((np.clip(mean / WIDEST, -1, 1) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))
        out.append(hilbert(np.stack(points, axis=1), BITS))
    return pa.array(np.concatenate(out) if out else np.empty(0), pa.int64())


def _cuts(first: int, tokens: int, length: int) -> Iterator[tuple[int, int, int]]:
    """Split ``tokens`` that follow ``first`` others along ``length``-sized sequences: start, sequence, offset."""
    done = 0
    while done < tokens:
        sequence, offset = divmod(first + done, length)
        yield done, sequence, offset
        done += min(tokens - done, length - offset)


class _Packer:
    """Writes the pieces of one partition; holds back those of the sequence that is not full yet."""

    def __init__(self, length: int, base: int):
        self.length, self.base, self.total = length, base, 0
        self.open: list[tuple] = []

    def add(self, key: pa.Scalar, ids: bytes) -> list[tuple]:
        """Pieces that are final: key, start, ids, tokens of the document, sequence, offset."""
        tokens, full = len(ids) // 4, []
        for start, sequence, offset in _cuts(self.total, tokens, self.length):
            size = min(tokens - start, self.length - offset)
            self.open.append((key, start, ids[4 * start : 4 * (start + size)], tokens, self.base + sequence, offset))
            if offset + size == self.length:
                full += self.open
                self.open = []
        self.total += tokens
        return full

    def finish(self) -> list[tuple]:
        """Deal the tokens of the last sequence out to sequences of falling powers of two."""
        sequence, left = divmod(self.total, self.length)
        ends = np.cumsum([1 << b for b in range(self.length.bit_length(), -1, -1) if left >> b & 1]).tolist()
        out, k, begin = [], 0, 0
        for key, start, ids, tokens, _, offset in self.open:
            done, size = 0, len(ids) // 4
            while done < size:
                part = min(size - done, ends[k] - offset - done)
                out.append((key, start + done, ids[4 * done : 4 * (done + part)], tokens, self.base + sequence + k, offset + done - begin))
                done += part
                if offset + done == ends[k]:
                    k, begin = k + 1, ends[k]
        return out


def pack(docs: DataFrame, ranks: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Encode all documents and pack them into sequences of at most ``length`` tokens.

    ``ranks`` is the path of a byte-pair rank file on every executor.  Each text
    is followed by ``end_id``; a null text counts as empty.  Returns one row per
    piece: ``id_col``, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (unsigned 32-bit, little-endian), ``doc_tokens``, ``sequence_id``
    and ``offset`` (where in the sequence it lies).
    """
    bound_batches(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[id_col].dataType

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks)
        packer = _Packer(length, TaskContext.get().partitionId() << 40)
        id_type = None

        def rows(found: list[tuple]) -> pa.RecordBatch:
            keys, start, ids, tokens, sequence, offset = zip(*found, strict=True)
            longs = [pa.array(x, pa.int64()) for x in (start, [len(x) // 4 for x in ids], tokens, sequence, offset)]
            return pa.RecordBatch.from_arrays([pa.array(keys, id_type), *longs[:2], pa.array(ids, pa.binary()), *longs[2:]],
                                              ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            id_type = batch["id"].type
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = []
                for key, ids in zip(part["id"].to_pylist(), encoder.ids(part["text"]), strict=True):
                    found += packer.add(key, ids + end)
                if found:
                    yield rows(found)
        if packer.open:
            yield rows(packer.finish())

    placed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), curve_place(text_col).alias("place"))
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").select("id", "text")
    packed = ordered.mapInArrow(pieces, f"id {kind.simpleString()}, start long, length long, ids binary, "
                                        "doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
