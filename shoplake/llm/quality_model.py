"""Document quality from supervised subword embeddings.

Each word, each pair of neighbouring words and each run of three or four
characters (as UTF-8 bytes, word ends included) is hashed to a learned vector.
A text is the average of its vectors, and a softmax layer turns that average
into the chance that the text is good.  Training is stochastic gradient descent
in numpy on a bounded sample of labelled documents.

The output layer is linear in the average, so it is applied to every vector
once after training: scoring then adds up one number per feature of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import text_arrays as ta
from shoplake.llm.storage import bound_batches

#: Number of hashed vectors and their length.
BUCKETS, DIMENSIONS = 1 << 17, 8
#: Labelled documents that training reads at most; enough for a few kinds of poor text in several languages.
TRAINING_DOCUMENTS = 2000
EPOCHS, RATE = 5, 4.0
#: All pairs of a word with itself share this feature, so that stuttering is learned once for all words.
SAME_WORD_TWICE = 0


@dataclass
class QualityModel:
    """What each feature adds to the log odds of a good text, and the log odds of a text without features."""

    weights: np.ndarray
    bias: float


def _features(block: ta.Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of a block in text order, by kind, each with the bounds of every text's features."""
    w = ta.words(block)
    h = ta.span_hashes(block.data, w.start, w.end)
    top = ta.U(64 - BUCKETS.bit_length() + 1)
    kinds = [((h >> top).astype(np.int64), w.bounds)]
    if len(h) > 1:
        pair = (ta.run_hashes(h, 2) >> top).astype(np.int64)
        pair[h[1:] == h[:-1]] = SAME_WORD_TWICE
        inside = w.text[1:] == w.text[:-1]
        kinds.append((pair[inside], np.searchsorted(w.text[1:][inside], np.arange(len(block) + 1))))
    data = np.where(ta._IS_WORD[block.data], block.data, 32).astype(np.uint32)
    for n in (3, 4):
        if len(data) < n:
            continue
        m = len(data) - n + 1
        runs = data[:m].copy()
        for i in range(1, n):
            runs |= data[i : i + m] << np.uint32(8 * i)
        runs = (runs * np.uint32(0x9E3779B1) + np.uint32(n)) * np.uint32(0x85EBCA77)
        runs = (runs >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64)
        inside = np.ones(m, bool)
        for i in range(1, n):  # runs that would reach into the next text
            cuts = block.offsets[1:-1] - i
            inside[cuts[(cuts >= 0) & (cuts < m)]] = False
        before = np.concatenate([[0], np.cumsum(inside)])
        kinds.append((runs[inside], before[np.minimum(block.offsets, m)]))
    return kinds


def _score(texts: pa.Array, model: QualityModel) -> pa.Array:
    out = []
    for block in ta.blocks(texts):
        total, count = np.zeros(len(block)), np.zeros(len(block))
        for numbers, bounds in _features(block):
            sums = np.concatenate([[0.0], np.cumsum(model.weights[numbers], dtype=np.float64)])
            total += sums[bounds[1:]] - sums[bounds[:-1]]
            count += np.diff(bounds)
        out.append(1 / (1 + np.exp(-(model.bias + total / np.maximum(count, 1)))))
    return pa.array(np.concatenate(out) if out else np.empty(0), pa.float64())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of each text with their shares, for training."""
    for batch in batches:
        for block in ta.blocks(batch["text"]):
            kinds = _features(block)
            numbers, shares = [], []
            for i in range(len(block)):
                own = np.concatenate([n[b[i] : b[i + 1]] for n, b in kinds])
                found, times = np.unique(own, return_counts=True)
                numbers.append(found.astype(np.int32).tobytes())
                shares.append((times / max(1, len(own))).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["label"].slice(block.first, len(block)), pa.array(numbers, pa.binary()), pa.array(shares, pa.binary())],
                ["label", "numbers", "shares"],
            )


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, id_col: str = "doc_id",
        text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from at most ``most`` labelled documents, picked by a hash of their id.

    Labels other than 0 and 1 and labels without a document are left out.
    Without any label the model gives 0.5 to every text.
    """
    picked = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(most)
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    # The features stay in Arrow's buffers, which are given back after training.
    rows = (
        texts.join(F.broadcast(picked), "_id").orderBy("_id").select("label", "text")
        .mapInArrow(_counted, "label int, numbers binary, shares binary").toArrow()
    )
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    examples = [(np.frombuffer(n.as_buffer(), np.int32), np.frombuffer(s.as_buffer(), np.float32), label.as_py())
                for label, n, s in zip(rows["label"], rows["numbers"], rows["shares"], strict=True)]
    steps, step = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(examples)):
            numbers, shares, label = examples[k]
            rate = RATE * (1 - step / steps)
            step += 1
            mean = shares @ vectors[numbers]
            odds = np.exp((z := mean @ layer + bias) - z.max())
            error = odds / odds.sum()
            error[label] -= 1
            back = layer @ error
            layer -= 0.1 * rate * np.outer(mean, error)
            bias -= 0.02 * rate * error
            vectors[numbers] -= rate * np.outer(shares, back)
    del rows, examples
    pa.default_memory_pool().release_unused()
    side = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ side).astype(np.float32), float(bias[1] - bias[0]))


def with_score(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """Add the chance, 0 to 1, that each whole text is good; null and empty texts get the model's prior chance."""
    bound_batches(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return _score(texts, held.value)

    return docs.withColumn(score_col, score(text_col))
