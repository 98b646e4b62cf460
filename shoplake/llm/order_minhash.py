"""Near-duplicate documents by order MinHash, verified by banded alignment.

A document's shingles are runs of five words, each labelled with how often it
stood in the text before.  A sketch takes the three labelled shingles with the
least hash values and keeps them in text order, so two texts agree on it only
if they hold the same passages in the same order.  Documents that agree on any
of the sketches become candidates; a candidate is linked if an alignment of
its shingles within a diagonal band matches at least 0.8 of all shingles.

Equal texts are collapsed first.  In each bucket the members are compared with
one hub, the text that shares most buckets with others, and those that differ
from it with the hub of the rest and, if they are close to it, with a text
linked to it.  This joins large groups without comparing all their pairs.

Buckets that still hold several classes may hide links between them.  Their
texts are split by their rarest shingles: two texts as alike as a link asks for
must share one of them, so comparing the classes that meet there misses none.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from shoplake.llm import text_arrays as ta
from shoplake.llm.components import components
from shoplake.llm.storage import bound_batches, merge_joins, stored

SHINGLE, SIMILAR = 5, 0.8
#: Sketches of a document and shingles in each.  At similarity 0.8 a pair misses all sketches about once in 100,000.
SKETCHES, MINIMA = 16, 3
#: Texts at least this like a hub may be linked to a text that is linked to it: unlikeness adds up at most.
CLOSE = 2 * SIMILAR - 1
#: Counters for how many texts hold a shingle; shingles whose hashes start alike share one.
COUNTER_BITS = 20

_rng = np.random.default_rng(99)
_FLIPS = _rng.integers(1, 2**63, (SKETCHES, 1), dtype=np.uint64)
_FACTORS = _rng.integers(1, 2**63, (SKETCHES, 1), dtype=np.uint64) | ta.U(1)


def labelled_shingles(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's shingles with their occurrence number, in text order, and the bounds of each text.

    A text of one to four words has one shingle, made of all its words.
    """
    w = ta.words(block)
    h = ta.span_hashes(block.data, w.start, w.end)
    count = np.diff(w.bounds)
    short = (count > 0) & (count < SHINGLE)
    whole = np.zeros(len(h), bool)
    if len(h) >= SHINGLE:
        whole[: len(h) - SHINGLE + 1] = w.text[SHINGLE - 1 :] == w.text[: len(h) - SHINGLE + 1]
    values = np.zeros(len(h), np.uint64)
    grams = ta.run_hashes(h, SHINGLE)
    values[: len(grams)] = grams
    for i in np.flatnonzero(short):
        at = w.bounds[i]
        values[at] = ta.run_hashes(h[at : at + count[i]], int(count[i]))[0]
        whole[at] = True
    at = np.flatnonzero(whole)
    values, text = values[at], w.text[at]
    keys = values ^ ta.mix(text.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    times = np.empty(len(keys), np.uint64)
    times[order] = np.arange(len(keys)) - first
    return ta.mix(values + times * ta.U(0x9E3779B97F4A7C15)), np.searchsorted(text, np.arange(len(block) + 1))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """One bucket number for each sketch of a text."""
    out, rows = [], max(1, (1 << 19) // len(shingles))
    for at in range(0, SKETCHES, rows):
        ranks = (shingles ^ _FLIPS[at : at + rows]) * _FACTORS[at : at + rows]
        if len(shingles) > MINIMA:
            least = np.sort(np.argpartition(ranks, MINIMA - 1, axis=1)[:, :MINIMA], axis=1)
        else:
            least = np.tile(np.arange(len(shingles)), (len(ranks), 1))
        value = np.arange(at, at + len(ranks), dtype=np.uint64) + ta.U(1)
        for column in shingles[least].T:
            value = ta.mix(value * ta.U(0x9E3779B97F4A7C15) + column)
        out.append(value)
    return np.concatenate(out)


@F.arrow_udf(StructType([StructField("same_a", LongType()), StructField("same_b", LongType()), StructField("shingles", LongType()),
                         StructField("buckets", ArrayType(LongType()))]))
def _sketches(texts: pa.Array) -> pa.Array:
    """Two hashes of the word sequence, the number of shingles and the bucket numbers of each text."""
    same_a, same_b, counts, buckets = [], [], [], []
    for block in ta.blocks(texts):
        values, bounds = labelled_shingles(block)
        for i in range(len(block)):
            own = values[bounds[i] : bounds[i + 1]]
            places = np.arange(1, len(own) + 1, dtype=np.uint64)
            same_a.append(np.bitwise_xor.reduce(ta.mix(own + places)) if len(own) else ta.U(0))
            same_b.append(np.add.reduce(ta.mix(own * (places + places + ta.U(1)))) if len(own) else ta.U(0))
            counts.append(len(own))
            buckets.append(_sketch(own).view(np.int64) if len(own) else np.empty(0, np.int64))
    longs = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
    ends = np.concatenate([[0], np.cumsum([len(b) for b in buckets])]).astype(np.int32)
    flat = pa.array(np.concatenate(buckets) if buckets else np.empty(0, np.int64))
    return pa.StructArray.from_arrays(
        [longs(same_a), longs(same_b), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), flat)],
        ["same_a", "same_b", "shingles", "buckets"])


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Matched shingles of the best order-keeping alignment within a band, over all shingles of both texts.

    Labelled shingles are unique in a text, so the alignment is the longest
    rising run of matches.  Matches further apart than a similarity of
    ``SIMILAR`` allows lie outside the band.
    """
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    every = len(a) + len(b)
    if not len(at_a) or len(at_a) < SIMILAR * (every - len(at_a)):
        return len(at_a) / max(1, every - len(at_a))
    order = np.argsort(at_a)
    at_a, at_b = at_a[order], at_b[order]
    at_b = at_b[np.abs(at_b - at_a) <= (1 - SIMILAR) * every]
    if np.all(at_b[1:] > at_b[:-1]):
        matched = len(at_b)
    else:
        ends: list[int] = []
        for x in at_b.tolist():
            k = bisect_left(ends, x)
            ends[k : k + 1] = [x]
        matched = len(ends)
    return matched / (every - matched)


@F.arrow_udf(DoubleType())
def _aligned(one: pa.Array, other: pa.Array) -> pa.Array:
    def shingles(texts: pa.Array) -> list[np.ndarray]:
        return [v[b[i] : b[i + 1]] for block in ta.blocks(texts) for v, b in [labelled_shingles(block)] for i in range(len(block))]

    return pa.array([aligned_similarity(a, b) for a, b in zip(shingles(one), shingles(other), strict=True)], pa.float64())


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Pair every member of a bucket with the bucket's hub."""
    hubs = members.groupBy("bucket").agg(F.max(F.struct("shared", -F.col("node"), "shingles")).alias("hub"), F.count("*").alias("n"))
    hubs = hubs.where("n > 1").select("bucket", (-F.col("hub.col2")).alias("hub"), F.col("hub.shingles").alias("hub_shingles"))
    return members.join(hubs, "bucket").where("node <> hub")


def _compared(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """How alike the texts of each pair ``(node, hub)`` are."""
    asked = pairs.select("node", "hub").distinct()
    both = asked.join(words.hint("merge"), "node").join(words.toDF("hub", "hub_words").hint("merge"), "hub")
    return stored(both.select("node", "hub", _aligned("words", "hub_words").alias("likeness")), "compared")


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> ta.U(64 - COUNTER_BITS)).astype(np.int64)


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """The rarest shingles of ``texts (node, class, words)``, so many that similar texts share one.

    All texts order their shingles alike, from rare to common.  ``rest`` counts a
    text's shingles from this one on, ``size`` all of them.  Shingles that no other text has are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for block in ta.blocks(batch["words"]):
                n += np.bincount(_counter(labelled_shingles(block)[0]), minlength=len(n))
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], ["counter", "n"])

    found = texts.select("words").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros(1 << COUNTER_BITS, np.int64)
    holders[found["counter"].to_numpy()] = found["n"].to_numpy()
    held = texts.sparkSession.sparkContext.broadcast(holders)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch["words"]):
                values, bounds = labelled_shingles(block)
                text, n = np.repeat(np.arange(len(block)), np.diff(bounds)), held.value[_counter(values)]
                order = np.lexsort((values, n, text))
                size = np.diff(bounds)[text]
                rest = bounds[1:][text] - np.arange(len(values))
                at = np.flatnonzero((rest >= SIMILAR * size - 1e-6) & (n[order] > 1))
                rows = pa.array(text[at] + block.first)
                yield pa.RecordBatch.from_arrays(
                    [batch["node"].take(rows), batch["class"].take(rows), pa.array(values[order][at].view(np.int64)), pa.array(rest[at]), pa.array(size[at])],
                    ["node", "class", "shingle", "rest", "size"])

    kind = texts.schema["node"].dataType.simpleString()
    found = texts.select("node", "class", "words").mapInArrow(rarest, f"node {kind}, class {kind}, shingle long, rest long, size long")
    found = stored(found, "rare-shingles")
    held.destroy()
    return found


def _pairs_between_classes(members: DataFrame, classes: DataFrame, words: DataFrame) -> DataFrame:
    """All pairs from different classes that may be similar, among the texts of buckets with several classes."""
    named = members.select("node", "bucket").join(classes, "node", "left").select("node", "bucket", F.coalesce("component", "node").alias("class"))
    mixed = named.groupBy("bucket").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).where("lo < hi").select("bucket")
    texts = named.join(mixed, "bucket").select("node", "class").distinct().join(words.hint("merge"), "node")
    rare = _rare_shingles(texts)
    # Only texts outside a shingle's largest class look for partners, so a large class is never paired with itself.
    sizes = rare.groupBy("shingle", "class").agg(F.count("*").alias("n")).groupBy("shingle")
    largest = sizes.agg(F.max(F.struct("n", "class")).alias("most"), F.count("*").alias("classes")).where("classes > 1")
    few = rare.join(largest.select("shingle", F.col("most.class").alias("largest")), "shingle").where("class <> largest")
    few = few.select("shingle", F.col("node").alias("hub"), F.col("class").alias("hub_class"), F.col("rest").alias("hub_rest"), F.col("size").alias("hub_size"))
    # What two texts share comes at or after the first shingle they share.
    enough = F.least("rest", "hub_rest") >= SIMILAR / (1 + SIMILAR) * (F.col("size") + F.col("hub_size")) - 1e-6
    pairs = rare.join(few, "shingle").where(F.col("class") != F.col("hub_class")).where(enough)
    return pairs.select(F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document the class of near copies it belongs to.

    Returns ``id_col``, ``class_id`` (the least id of the class), ``n_links``
    (verified links of its text to different texts) and ``kept``, true for one
    document of each class.  Texts without words are copies of each other.  A
    document without an id stays unless a document with an id has its text.
    """
    bound_batches(docs.sparkSession)
    with merge_joins(docs.sparkSession):
        rows = docs.select(F.col(id_col).alias("id"), _sketches(F.col(text_col)).alias("s")).select("id", "s.*")
        rows = stored(rows, "sketches")
        same = ["same_a", "same_b", "shingles"]
        texts = stored(rows.groupBy(*same).agg(F.min("id").alias("node"), F.min("buckets").alias("buckets")), "texts")

        members = texts.where("node is not null").select("node", "shingles", F.explode("buckets").alias("bucket"))
        sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        members = members.join(sizes, "bucket")
        shared = members.groupBy("node").agg(F.sum("size").alias("shared"))
        members = stored(members.drop("size").join(shared, "node"), "buckets")
        wanted = members.select("node").distinct()
        words = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("words"))
        words = stored(words.join(wanted.hint("merge"), "node").groupBy("node").agg(F.min("words").alias("words")), "candidates")

        near = F.least("shingles", "hub_shingles") >= SIMILAR * F.greatest("shingles", "hub_shingles")
        linked = F.col("likeness") >= SIMILAR
        pairs = _hub_pairs(members)
        first = _compared(pairs.where(near), words)
        judged = stored(pairs.join(first, ["node", "hub"], "left"), "judged")
        others = judged.where(~F.coalesce(linked, F.lit(False))).select("node", "shingles", "bucket", "shared", "likeness")
        partners = judged.where(linked).groupBy("bucket").agg(F.max(F.struct(F.xxhash64("node", "bucket"), "node", "shingles")).alias("p"))
        partners = partners.select("bucket", F.col("p.node").alias("hub"), F.col("p.shingles").alias("hub_shingles"))
        close = others.where(F.col("likeness") >= CLOSE).join(partners, "bucket")
        second = _compared(_hub_pairs(others.drop("likeness")).where(near).select("node", "hub").union(close.where(near).select("node", "hub")), words)
        links = first.union(second).where(linked)
        edges = links.select(F.col("node").alias("a"), F.col("hub").alias("b"))
        links = links.union(_compared(_pairs_between_classes(members, components(edges), words), words).where(linked))

        links = links.select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()
        degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
        classes = texts.select(*same, "node").join(components(links), "node", "left").join(degree, "node", "left")
        classes = classes.select(*same, F.coalesce("component", "node").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
        classes = stored(classes, "classes")
    kept = F.coalesce(F.col("id") == F.col("class_id"), F.col("class_id").isNull())
    return rows.drop("buckets").join(classes, same).select(F.col("id").alias(id_col), "class_id", "n_links", kept.alias("kept"))
