"""Text likelihood under a hidden Markov language model.

A latent state (in practice: a language or a kind of text) changes from token to
token and emits a word class, and the class emits the word by its corpus
frequency.  The most frequent words are classes of their own; the rest share
a class with the words that end alike.  This keeps the latent part small
whatever the vocabulary, while every word's count still comes from all
training text.

Baum-Welch steps run over all training documents: each task adds up expected
counts, Spark sums them, and the driver divides.  They start from random
emissions and end when the likelihood of the training text stops rising.  Word
counts never meet in one place: documents are dealt to parts, each part asks for
the counts of its distinct words, and the answers come back to the part that
asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm import text_arrays as ta
from shoplake.llm.storage import bound_batches, stored

STATES = 8
#: Word classes by ending, and frequent words with a class of their own; class 0 is the end of a text.
ENDINGS, FREQUENT = 1024, 1024
CLASSES = 1 + ENDINGS + FREQUENT
#: Training ends when a step raises the log likelihood by a smaller share than this.
LEAST_GAIN = 1e-5
#: After each step that helps, the next goes so much further; after one that doesn't, it starts from the plain step again.
FURTHER = 1.3
#: Tokens of training texts that a task walks at once, and that are dealt to one part; a longer text is walked alone.
WALKED, PART_TOKENS = 2 << 20, 2 << 20
#: Text bytes of a part.
PART_BYTES = 16 << 20
#: Stands for the end of a text among the word hashes.
END = np.int64(0)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Model:
    """Start, transition and emission chances of the states, the frequent words, and each class's share of all counts."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray
    frequent: np.ndarray
    class_size: np.ndarray


def _tokens(block: ta.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased word hashes with an end after each text, the ending class of each, and each text's bounds."""
    data = _LOWER[block.data]
    w = ta.words(block)
    h = ta.span_hashes(data, w.start, w.end)
    h[h == 0] = 1
    ending = np.zeros(len(h), np.uint32)
    for back in (1, 2, 3):
        at = w.end - back
        ending = ending * np.uint32(257) + np.where(at >= w.start, data[np.maximum(at, 0)], 0).astype(np.uint32)
    ending = 1 + ((ending * np.uint32(0x9E3779B1)) >> np.uint32(16)) % np.uint32(ENDINGS)
    ends = w.bounds[1:]
    return np.insert(h.view(np.int64), ends, END), np.insert(ending.astype(np.int64), ends, 0), w.bounds + np.arange(len(block) + 1)


def _classes(words: np.ndarray, ending: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    if not len(frequent):
        return ending
    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where((frequent[at] == words) & (words != END), 1 + ENDINGS + at, ending)


def _lockstep(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk all sequences at once: for each step, the sequences still running (longest first) and their tokens."""
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    running = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
    first = bounds[:-1][order]
    for t, n in enumerate(running):
        yield order[:n], first[:n] + t


def log_likelihood(classes: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """log10 chance of each whole class sequence, by the scaled forward recursion."""
    total = np.zeros(len(bounds) - 1)
    emits, state = np.ascontiguousarray(model.emits.T), None
    for who, at in _lockstep(bounds):
        state = (model.start if state is None else state[: len(who)] @ model.moves) * emits[classes[at]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[who] += np.log10(scale)
    return total


def side_by_side(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All first tokens, then all second ones and so on, longest text first, and how many texts reach each step."""
    steps = list(_lockstep(bounds))
    return classes[np.concatenate([at for _, at in steps])], np.array([len(who) for who, _ in steps])


def expected_counts(classes: np.ndarray, running: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected starts, moves and emissions of the states over texts side by side (one Baum-Welch step), and their log likelihood."""
    start, moves = model.start.astype(np.float32), model.moves.astype(np.float32)
    chance = np.ascontiguousarray(model.emits.T, np.float32)[classes]  # becomes each state's chance, first by what came before
    scales, ends = np.empty(len(classes), np.float32), np.cumsum(running)
    before = None
    for n, end in zip(running.tolist(), ends.tolist()):
        state = chance[end - n : end]
        state *= start if before is None else before[:n] @ moves
        scales[end - n : end] = scale = state.sum(axis=1)
        state /= scale[:, None]
        before = state
    moved, after = np.zeros((STATES, STATES)), None
    for n, end in zip(running[::-1].tolist(), ends[::-1].tolist()):
        state = chance[end - n : end]
        if after is not None:  # then by what comes after, for texts that go on
            going = state[: len(after)]
            ratio = after / (going @ moves)
            moved += going.T @ ratio
            going *= ratio @ moves.T
        after = state
    out = np.stack([np.bincount(classes, chance[:, k], CLASSES) for k in range(STATES)])
    return chance[: running[0]].sum(axis=0, dtype=np.float64), moved * model.moves, out, float(np.log(scales).sum(dtype=np.float64))


def _improved(model: Model, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Model:
    """The model that makes the expected counts likeliest; no state loses a class that others have."""
    emits = emits + 0.5 * emits.sum(axis=0) / max(1.0, emits.sum()) * CLASSES ** 0.5 + 1e-3
    start, moves = start + 0.1, moves + 0.1
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True),
                 model.frequent, model.class_size)


def _beyond(model: Model, better: Model, reach: float) -> Model:
    """The model ``reach`` times as far from ``model`` as ``better`` is, by the ratio of their chances."""
    def far(now: np.ndarray, then: np.ndarray) -> np.ndarray:
        chances = now * (then / now) ** reach
        return chances / chances.sum(axis=-1, keepdims=True)

    return Model(far(model.start, better.start), far(model.moves, better.moves), far(model.emits, better.emits), model.frequent, model.class_size)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ta.blocks(batch["text"], 4 << 20):
            words, ending, _ = _tokens(block)
            found, one, times = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(ending[one]), pa.array(times)], ["word", "ending", "n"])


def walks(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """All whole texts as word classes, side by side in rows ``(classes, running)`` of about :data:`WALKED` tokens.

    Texts of like length are dealt to the same parts, so few steps are walked by few texts.
    """
    def classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch["text"], 4 << 20):
                words, ending, bounds = _tokens(block)
                data = pa.py_buffer(_classes(words, ending, frequent).astype(np.int16))
                rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(2 * bounds.astype(np.int64)), data])
                yield pa.RecordBatch.from_arrays([rows.cast(pa.binary())], ["classes"])

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(texts: list[bytes]) -> pa.RecordBatch:
            bounds = np.concatenate([[0], np.cumsum([len(t) // 2 for t in texts])])
            classes, running = side_by_side(np.frombuffer(b"".join(texts), np.int16), bounds)
            return pa.RecordBatch.from_pydict({"classes": [classes.tobytes()], "running": [running.astype(np.int32).tobytes()]})

        waiting, size = [], 0
        for batch in batches:
            for text in batch["classes"].to_pylist():
                if waiting and size + len(text) > 2 * WALKED:
                    yield row(waiting)
                    waiting, size = [], 0
                waiting.append(text)
                size += len(text)
        if waiting:
            yield row(waiting)

    length = F.octet_length("classes")
    rows = stored(texts.mapInArrow(classified, "classes binary").withColumn("kind", F.floor(F.log2(length)).cast("int")), "classified-texts")
    parts = rows.groupBy("kind").agg((F.floor(F.sum(length) / (2 * PART_TOKENS)) + 1).alias("parts")).collect()
    of_kind = F.element_at(F.create_map(*[F.lit(int(x)) for p in parts for x in p]), F.col("kind")) if parts else F.lit(1)
    dealt = rows.repartition(sum(p.parts for p in parts) or 1, "kind", F.pmod(F.xxhash64("classes", F.rand(3)), of_kind))
    return dealt.sortWithinPartitions(F.desc(length)).select("classes").mapInArrow(walked, "classes binary, running binary")


def fit(texts: DataFrame, counts: DataFrame) -> Model:
    """Train on ``texts (text)``; ``counts (word, ending, n)`` are their word counts."""
    top = counts.where(F.col("word") != int(END)).orderBy(F.desc("n"), "word").limit(FREQUENT)
    frequent = np.sort(np.array([r.word for r in top.select("word").collect()], np.int64))
    # Only what is common to a class is gathered: one row for each frequent word and each ending.
    marked = counts.join(F.broadcast(top.select("word", F.lit(True).alias("own"))), "word", "left")
    sizes = marked.groupBy("ending", F.when(F.col("own"), F.col("word")).alias("own_word")).agg(F.sum(F.col("n") + 1).alias("size")).collect()
    class_size = np.ones(CLASSES)
    for r in sizes:
        class_size[r.ending if r.own_word is None else 1 + ENDINGS + np.searchsorted(frequent, r.own_word)] += r["size"]
    even = np.full((STATES, STATES), 0.05 / (STATES - 1))
    np.fill_diagonal(even, 0.95)
    model = Model(np.full(STATES, 1 / STATES), even, np.random.default_rng(11).dirichlet(np.ones(CLASSES), STATES), frequent, class_size)
    before, reach, plain, sequences = -np.inf, 1.0, model, stored(walks(texts, frequent), "training-walks")
    while True:
        held = texts.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, total = np.zeros((STATES, 1 + STATES + CLASSES)), 0.0
            for batch in batches:
                for classes, running in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                    found = expected_counts(np.frombuffer(classes, np.int16), np.frombuffer(running, np.int32), held.value)
                    sums += np.hstack([found[0][:, None], *found[1:3]])
                    total += found[3]
            cells = np.append(sums, total)
            at = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(cells[at])], ["cell", "n"])

        cells = sequences.mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        sums = np.zeros(STATES * (1 + STATES + CLASSES) + 1)
        sums[cells["cell"].to_numpy()] = cells["n"].to_numpy()
        sums, likelihood = sums[:-1].reshape(STATES, -1), sums[-1]
        held.unpersist()
        if likelihood < before and reach > 1:
            model, reach = plain, 1.0
            continue
        plain = _improved(model, sums[:, 0], sums[:, 1 : 1 + STATES], sums[:, 1 + STATES :])
        if likelihood - before <= LEAST_GAIN * abs(likelihood):
            return plain
        before, model, reach = likelihood, _beyond(model, plain, reach), reach * FURTHER


def score(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text; the model and the counts learn from rows where ``training`` holds.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (of them
    seen in training), ``train_tokens``, ``base_score`` (log10 chance under add-one
    word frequencies) and ``score`` (log10 chance under the model).  A null text
    counts as empty.  Rows with a null ``training`` are not learned from.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    texts = rows.where("training").select("text")
    counts = stored(texts.mapInArrow(_word_counts, "word long, ending long, n long")
                    .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    model = fit(texts, counts)
    seen = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    held = docs.sparkSession.sparkContext.broadcast(model)
    tokens, base = seen.n, np.log10(seen.n + seen.v + 1)

    parts = max(1, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES)
    dealt = rows.select("id", "text", F.pmod(F.xxhash64("id", F.length("text")), F.lit(parts)).alias("part"))

    def distinct(table: pa.Table) -> pa.Table:
        found = [np.unique(_tokens(block)[0]) for block in ta.blocks(table["text"], 4 << 20)]
        found = np.unique(np.concatenate(found))
        return pa.table({"word": found, "part": pa.array(np.full(len(found), table["part"][0].as_py()))})

    def scored(table: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["word"].to_numpy())
        known, times = answers["word"].to_numpy()[order], answers["n"].to_numpy()[order]
        model, out = held.value, []
        sequences = []
        for block in ta.blocks(table["text"], 4 << 20):
            words, ending, bounds = _tokens(block)
            n = np.zeros(len(words))
            if len(known):
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                n = np.where(known[at] == words, times[at], 0)
            classes = _classes(words, ending, model.frequent)
            plain = np.log10(n + 1)
            within = np.add.reduceat(plain - np.log10(model.class_size[classes]), bounds[:-1])
            sizes = np.diff(bounds)
            out.append((sizes, np.add.reduceat((n > 0).astype(np.int64), bounds[:-1]), np.add.reduceat(plain, bounds[:-1]) - sizes * base, within))
            sequences.append(classes.astype(np.int16))
        sizes, seen_, plain, within = map(np.concatenate, zip(*out, strict=True))
        latent = log_likelihood(np.concatenate(sequences), np.concatenate([[0], np.cumsum(sizes)]), model)
        return pa.table({"id": table["id"], "n_tokens": sizes, "n_known": seen_, "base_score": plain, "score": within + latent})

    asked = dealt.groupBy("part").applyInArrow(distinct, "word long, part long")
    answers = asked.join(counts.select("word", "n").hint("merge"), "word")
    fields = f"id {kind}, n_tokens long, n_known long, base_score double, score double"
    done = dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(scored, fields)
    return done.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
