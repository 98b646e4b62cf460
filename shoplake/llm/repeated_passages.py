"""Remove passages that stand more than once, by prefix-partitioned suffix trees.

A suffix here starts at a word and matters for its first ``WINDOW`` words: if
two suffixes share them, both passages are repeats.  One tree over all suffixes
would not fit anywhere, so suffixes are split into many small subtrees.

Suffixes that cannot repeat are never exchanged.  In every window the ten-word
phrase with the least hash is its anchor; equal windows have equal anchors, so
only windows whose anchor occurs twice are looked at further.  Neighbouring
windows with one anchor travel together as a stretch of text.  All stretches of
a phrase meet in one task, which splits their suffixes by longer and longer
prefixes.  A suffix that is alone leaves the tree at once, and the nodes that
are still shared at full depth give the repeats.

A phrase that stands in very many places could have more stretches than a task
holds.  Its suffixes are dealt by their prefix of full depth instead: each such
prefix is one leaf group, and Spark adds up how often it stands, which needs no
more memory for a frequent phrase than for a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoplake.llm import text_arrays as ta
from shoplake.llm.storage import bound_batches

#: Words of a window, and of the phrase that anchors it.
WINDOW, PHRASE = 35, 10
#: Text that one subtree task splits at a time; a single phrase's distinct stretches stay together.
TREE_BYTES = 4 << 20
#: Stretches of one phrase that a subtree may get; the suffixes of a more frequent phrase are dealt by their full prefix.
TREE_STRETCHES = 1000


def _stretches(w: ta.Words, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: first and last window, and the anchor phrase's hash."""
    if len(h) < WINDOW:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.int64),)
    phrases = ta.run_hashes(h, PHRASE)
    anchor = ta.leftmost_least(phrases, WINDOW - PHRASE + 1)
    starts = np.flatnonzero(w.text[WINDOW - 1 :] == w.text[: len(h) - WINDOW + 1])
    anchor = anchor[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return starts[first], starts[last], phrases[anchor[first]].view(np.int64)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct anchors of each text and how often each occurs in it."""
    for batch in batches:
        for block in ta.blocks(batch["text"]):
            w = ta.words(block)
            first, _, phrase = _stretches(w, ta.span_hashes(block.data, w.start, w.end))
            text = w.text[first]
            order = np.lexsort((phrase, text))
            text, phrase = text[order], phrase[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (phrase[1:] != phrase[:-1])
            at = np.flatnonzero(new)
            rows = pa.array(text[at] + block.first)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"].take(rows), batch["_text"].take(rows), pa.array(phrase[at]), pa.array(np.diff(np.append(at, len(text))))],
                ["_id", "_text", "phrase", "times"])


def _wanted_stretches(batches: Iterator[pa.RecordBatch], give: str) -> Iterator[pa.RecordBatch]:
    """Stretches whose anchor is among the text's ``phrases``.

    ``give`` says what of them: the ``places`` where they stand, or for the
    distinct ones of a batch and their number the ``words`` or the ``windows``,
    each with its place in the stretch and a hash of its words.
    """
    for batch in batches:
        for block in ta.blocks(batch["text"]):
            w = ta.words(block)
            h = ta.span_hashes(block.data, w.start, w.end)
            first, last, phrase = _stretches(w, h)
            lists = batch["phrases"].slice(block.first, len(block))
            owner = np.repeat(np.arange(len(block)), np.diff(lists.offsets.to_numpy()))
            asked = np.unique(lists.flatten().to_numpy().view(np.uint64) ^ ta.mix(owner.astype(np.uint64)))
            keep = np.isin(phrase.view(np.uint64) ^ ta.mix(w.text[first].astype(np.uint64)), asked)
            first, last, phrase = first[keep], last[keep], phrase[keep]
            to = last + WINDOW - 1
            name = ta.span_hashes(np.where(ta._IS_WORD[block.data], block.data, 32).astype(np.uint8), w.start[first], w.end[to])
            name = ta.mix(name + (to - first).astype(np.uint64)).view(np.int64)
            if give == "places":
                rows = pa.array(w.text[first] + block.first)
                yield pa.RecordBatch.from_arrays(
                    [batch["_id"].take(rows), batch["_text"].take(rows), pa.array(phrase), pa.array(name),
                     pa.array(first - w.bounds[w.text[first]])], ["_id", "_text", "phrase", "name", "first"])
                continue
            _, one, times = np.unique(name, return_index=True, return_counts=True)
            if give == "windows":
                count = (last - first)[one] + 1
                at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                window = ta.mix(ta.run_hashes(h, WINDOW)[np.repeat(first[one], count) + at]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(x, count)) for x in (phrase[one], name[one])] + [pa.array(at), pa.array(window), pa.array(np.repeat(times, count))],
                    ["phrase", "name", "at", "window", "times"])
                continue
            data = block.data.tobytes()
            texts = [data[a:b] for a, b in zip(w.start[first[one]].tolist(), w.end[to[one]].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(phrase[one]), pa.array(name[one]), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(times)],
                ["phrase", "name", "words", "times"])


def shared_suffixes(codes: np.ndarray, starts: np.ndarray, weight: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """Which suffixes of ``codes`` share their first ``depth`` items with another one.

    Builds the suffix tree from the root down, one level for each doubling of
    the prefix.  A node is a set of suffixes with one prefix; a suffix that
    is alone in its node, and stands there once, is a leaf and splits no further.
    """
    rank, size, left = codes.astype(np.int64), 1, np.arange(len(starts))
    while len(left):
        if 2 * size > depth:  # two prefixes that overlap make up the full depth
            node = _pairs(rank[starts[left]], rank[starts[left] + depth - size])
        else:
            node = rank[starts[left]]
        left = left[np.bincount(node, weights=weight[left])[node] > 1]
        if 2 * size > depth:
            break
        rank, size = _pairs(rank[:-size], rank[size:]), 2 * size
    out = np.zeros(len(starts), bool)
    out[left] = True
    return out


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number the distinct pairs of two arrays of small numbers."""
    return np.unique(a * (int(b.max(initial=0)) + 1) + b, return_inverse=True)[1]


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the suffixes of each phrase's stretches; rows come sorted by phrase and stretch."""
    held, size = [], 0
    for batch in batches:
        phrase = batch["phrase"].to_numpy()
        turn = np.flatnonzero(phrase[1:] != phrase[:-1]) + 1
        if held and len(phrase) and held[-1]["phrase"][-1].as_py() != phrase[0]:
            turn = np.append(0, turn)
        if size + batch.nbytes > TREE_BYTES and len(turn):
            cut = int(turn[-1])
            yield _repeats(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held, size = [], 0
            batch = batch.slice(cut)
        held.append(batch)
        size += batch.nbytes
    if held:
        yield _repeats(pa.Table.from_batches(held))


def _repeats(rows: pa.Table) -> pa.RecordBatch:
    """Ranges of repeated windows in each distinct stretch."""
    name, phrase = rows["name"].to_numpy(), rows["phrase"].to_numpy()
    _, one, where = np.unique(np.stack([phrase, name]), axis=1, return_index=True, return_inverse=True)
    times = np.bincount(where.ravel(), weights=rows["times"].to_numpy())
    codes, starts, owner, first, base = [], [], [], [], 0
    at = 0
    for block in ta.blocks(rows["words"].combine_chunks().take(pa.array(one)), 1 << 40):
        w = ta.words(block)
        codes.append(ta.span_hashes(block.data, w.start, w.end))
        counts = np.diff(w.bounds) - WINDOW + 1
        text = np.repeat(np.arange(len(block)), counts)
        offset = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts.append(w.bounds[text] + offset + base)
        owner.append(text + at)
        first.append(offset)
        base, at = base + len(w.start), at + len(block)
    if not codes:
        return pa.RecordBatch.from_pydict({c: pa.array([], pa.int64()) for c in ("phrase", "name", "lo", "hi")})
    codes, starts, owner, first = map(np.concatenate, (codes, starts, owner, first))
    _, codes = np.unique(codes, return_inverse=True)
    found = np.flatnonzero(shared_suffixes(codes, starts, times[owner]))
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1] + 1) | (owner[found[1:]] != owner[found[:-1]])
    lo = found[new]
    hi = found[np.append(np.flatnonzero(new)[1:], len(found)) - 1] if len(found) else lo
    row = one[owner[lo]]
    return pa.RecordBatch.from_arrays([pa.array(phrase[row]), pa.array(name[row]), pa.array(first[lo]), pa.array(first[hi])],
                                      ["phrase", "name", "lo", "hi"])


@F.arrow_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())]))
def _without(texts: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
    """Count words and drop those covered by the windows that start between each low and high."""
    words, removed, kept = [], [], []
    for block in ta.blocks(texts):
        w = ta.words(block)
        steps = np.zeros(len(w.start) + 1, np.int64)
        lo, hi = lows.slice(block.first, len(block)), highs.slice(block.first, len(block))
        base = np.repeat(w.bounds[:-1], lo.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        np.add.at(steps, base + lo.flatten().to_numpy(), 1)
        np.add.at(steps, base + hi.flatten().to_numpy() + WINDOW, -1)
        stay = np.cumsum(steps[:-1]) == 0
        before = np.concatenate([[0], np.cumsum(stay)])
        count = before[w.bounds[1:]] - before[w.bounds[:-1]]
        words.append(np.diff(w.bounds))
        removed.append(words[-1] - count)
        start, end, text = w.start[stay], w.end[stay], w.text[stay]
        later = np.zeros(len(start), bool)
        later[1:] = text[1:] == text[:-1]
        data = block.data.copy()
        data[start[later] - 1] = 32  # the one space before every kept word but the first
        marks = np.zeros(len(data) + 1, np.int8)
        marks[start - later] += 1
        marks[end] -= 1
        # A word may end where the next one's space starts: both marks fall on one byte and cancel out.
        both = np.intersect1d(start - later, end)
        marks[both] = 0
        copied = np.cumsum(marks[:-1], dtype=np.int8) > 0
        sizes = np.concatenate([[0], np.cumsum(copied)])[block.offsets]
        out = data[copied]
        kept.append(pa.Array.from_buffers(pa.large_string(), len(block), [None, pa.py_buffer(sizes.astype(np.int64).tobytes()), pa.py_buffer(out.tobytes())]))
    whole = pa.concat_arrays(kept).cast(pa.string()) if kept else pa.array([], pa.string())
    both = [pa.array(np.concatenate(x) if x else np.empty(0), pa.int64()) for x in (words, removed)]
    return pa.StructArray.from_arrays([*both, whole], ["n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop every word that lies in a 35-word passage standing anywhere else as well.

    Returns ``id_col``, ``text`` (as given), ``n_words``, ``n_removed`` and
    ``kept_text``, the words left over, joined by one space.  Passages are
    judged on the input, also within one document, and all their copies go.
    Null texts have no words.  Rows that repeat a document are copies of it.
    ``keep`` names more columns to return; copies with one id get the same ones.
    """
    bound_batches(docs.sparkSession)
    id_type, given = docs.schema[id_col].dataType, docs
    # Just these columns, so that all joins with the texts share one exchange of them; "" stands for a null id.
    docs = docs.select(F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit("")).alias("_id"),
                       F.xxhash64(text_col).alias("_text"), F.col(text_col).alias("text"))
    key = ["_id", "_text"]
    keys = "_id string, _text long"
    phrases = docs.select(*key, "text").mapInArrow(_phrases, f"{keys}, phrase long, times long")
    repeated = phrases.groupBy("phrase").agg(F.sum("times").alias("n")).where("n > 1")
    frequent = F.col("n") > TREE_STRETCHES
    wanted = phrases.join(repeated.hint("merge"), "phrase").groupBy(*key).agg(
        F.collect_set(F.when(~frequent, F.col("phrase"))).alias("phrases"), F.collect_set(F.when(frequent, F.col("phrase"))).alias("frequent"))
    asked = docs.join(wanted.hint("merge"), key, "left").where("phrases is not null").select(*key, "text", "phrases", "frequent")

    stretches = asked.where(F.size("phrases") > 0).select(*key, "text", "phrases").mapInArrow(
        partial(_wanted_stretches, give="words"), "phrase long, name long, words string, times long")
    repeats = (
        stretches.repartition("phrase").sortWithinPartitions("phrase", "name")
        .mapInArrow(_subtrees, "phrase long, name long, lo long, hi long")
    )
    windows = asked.where(F.size("frequent") > 0).select(*key, "text", F.col("frequent").alias("phrases")).mapInArrow(
        partial(_wanted_stretches, give="windows"), "phrase long, name long, at long, window long, times long")
    standing = windows.groupBy("phrase", "window").agg(F.sum("times").alias("n")).where("n > 1").select("phrase", "window")
    leaves = windows.select("phrase", "name", "at", "window").distinct().join(standing.hint("merge"), ["phrase", "window"])
    repeats = repeats.unionByName(leaves.select("phrase", "name", F.col("at").alias("lo"), F.col("at").alias("hi")))
    places = asked.select(*key, "text", F.concat("phrases", "frequent").alias("phrases")).mapInArrow(
        partial(_wanted_stretches, give="places"), f"{keys}, phrase long, name long, first long")
    ranges = (
        places.join(repeats.hint("merge"), ["phrase", "name"])
        .groupBy(*key).agg(F.collect_list(F.struct((F.col("first") + F.col("lo")).alias("lo"), (F.col("first") + F.col("hi")).alias("hi"))).alias("r"))
    )
    none = F.array().cast("array<long>")
    found = docs.join(ranges.hint("merge"), key, "left")
    if keep:  # joined by the same key, so the texts stay where they are
        more = given.select(F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit("")).alias("_id"),
                            F.xxhash64(text_col).alias("_text"), F.struct(*keep).alias("more"))
        found = found.join(more.groupBy(*key).agg(F.min("more").alias("more")).hint("merge"), key)
    else:
        found = found.withColumn("more", F.lit(None))
    cut = found.select(
        "_id", "text", "more", _without("text", F.coalesce("r.lo", none), F.coalesce("r.hi", none)).alias("cut"))
    own_id = F.when(F.col("_id") != "", F.substring("_id", 2, 2**31 - 1).cast(id_type))
    return cut.select(own_id.alias(id_col), "text", "cut.n_words", "cut.n_removed", F.col("cut.kept").alias("kept_text"),
                      *(F.col("more")[c].alias(c) for c in keep))
