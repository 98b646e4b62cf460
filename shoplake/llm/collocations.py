"""Phrases whose words stand together far more often than chance would have it.

Phrases are counted in suffix subtrees.  Every place of a text starts a suffix,
which is cut after the longest phrase of interest.  Suffixes are dealt out by
their first words: where too many share one word, they are split by the next
one, until a group fits into memory.  A task builds the subtree of its groups
by sorting their suffixes, and reads each phrase's count from the leaves below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import bound_batches, stored
from shoplake.llm.text_arrays import U, Block, blocks, mix, span_hashes

#: Words of the longest phrase, and how often a phrase must occur.
LONGEST = 5
LEAST_COUNT = 100
#: Suffixes that a task holds at a time.
GROUP_ROWS = 500_000
#: Phrases reported for each language.
REPORTED = 2000
#: Bits of the tables that tell which words and pairs are rare; they have this size however many there are.
FILTER_BITS = 27
_BITS_IN_BITMAP = 1 << 15  # of Spark's bitmap functions; a place's other bits number its bitmap

_PART = 8 << 20  # bytes of text whose equal suffixes are counted together
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes that end a piece (and a word), and bytes that end a word only.
_ENDS_PIECE, _IN_WORD = np.zeros(256, bool), np.ones(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\v\f\r")] = True
_IN_WORD[list(b".,;:!?\n\v\f\r \t")] = False


class _Words:
    """The words of a block in lower case, joined by single spaces in ``data``; ``follows`` tells which go on a piece."""

    def __init__(self, block: Block):
        data = _LOWER[block.data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _IN_WORD[data]
        cut = block.offsets[1:-1]
        cut = cut[(cut > 0) & (cut < len(data))]
        cut = np.unique(cut[inside[cut] & inside[cut + 1]])  # one text ends with a word and the next starts with one
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if len(cut):
            edges = np.sort(np.concatenate([edges, cut, cut]))
        start, end = edges[::2], edges[1::2]
        self.text = np.searchsorted(block.offsets, start, "right") - 1
        ended = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data])])
        self.follows = np.zeros(len(start), bool)
        self.follows[1:] = (self.text[1:] == self.text[:-1]) & (ended[end[:-1]] == ended[start[1:]])
        size = end - start
        self.start = np.cumsum(size + 1) - size - 1
        self.end = self.start + size
        self.data = np.full(int(self.end[-1]) + 1 if len(size) else 0, 32, np.uint8)
        self.data[_spread(self.start, size)] = data[_spread(start, size)]

    def __len__(self) -> int:
        return len(self.start)

    def strings(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """The text of each ``data[start:end]``."""
        size = end - start
        where = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        text = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(where), pa.py_buffer(self.data[_spread(start, size)]))
        return text.cast(pa.string())


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``start``, ``start + 1``, ... for ``size`` steps each, one after the other."""
    total = int(size.sum())
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(total)


def _tongues(langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each row's language as a number, and a hash of each language."""
    coded = langs.dictionary_encode()
    digests = [hashlib.blake2b(name.encode(), digest_size=8).digest() for name in coded.dictionary.to_pylist()]
    return coded.indices.to_numpy(zero_copy_only=False), np.frombuffer(b"".join(digests), np.uint64)


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Small batches as tables of about :data:`_PART` bytes."""
    waiting, size = [], 0
    for batch in batches:
        if waiting and size + batch.nbytes > _PART:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
        waiting.append(batch)
        size += batch.nbytes
    if waiting:
        yield pa.Table.from_batches(waiting)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[_Words, np.ndarray, np.ndarray, pa.Array]]:
    """Words, the language number and the hash of each word, and the languages, for texts of some megabytes at a time."""
    for table in _joined(batches):
        langs = table["lang"].combine_chunks()
        number, hashes = _tongues(langs)
        names = langs.dictionary_encode().dictionary
        for block in blocks(table["text"], _PART):
            words = _Words(block)
            if len(words):
                lang = number[block.first + words.text]
                yield words, lang, span_hashes(words.data, words.start, words.end) ^ hashes[lang], names


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, lang, key, names in _parts(batches):
        _, first, n = np.unique(key, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(lang[first])), words.strings(words.start[first], words.end[first]),
             pa.array(key[first].view(np.int64)), pa.array(n)], ["lang", "phrase", "key", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """lang, phrase, key and n: every word of every language, a hash of both, and how often it occurs."""
    found = texts.mapInArrow(_count_words, "lang string, phrase string, key long, n long")
    return found.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))


def _place(key: np.ndarray) -> np.ndarray:
    return (key & U((1 << FILTER_BITS) - 1)).astype(np.int64)


def _is_set(table: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def frequent_filter(keys: DataFrame) -> np.ndarray:
    """A table of bits that are set for every ``key``; few others meet a set bit.

    It has :data:`FILTER_BITS` bits, so what comes to the driver doesn't grow
    with the number of words.  Where it fills up, fewer suffixes are left out.
    """
    place = F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)
    bits = (keys.groupBy(F.shiftright(place, 15).alias("bucket"))
            .agg(F.bitmap_construct_agg(place % _BITS_IN_BITMAP).alias("bits")))
    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8).reshape(-1, _BITS_IN_BITMAP // 8)
    for row in bits.collect():
        table[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def pair_counts(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """key and n: how often pairs of frequent words occur, counted together where their hashes share a place in a filter."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, key, _ in _parts(batches):
            often = _is_set(shared.value, _place(key))
            second = np.flatnonzero(words.follows[1:] & often[1:] & often[:-1]) + 1
            place, n = np.unique(_place(mix(key[second - 1]) + key[second]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(n.astype(np.int32))], ["key", "n"])

    return texts.mapInArrow(count, "key int, n int").groupBy("key").agg(F.sum("n").alias("n"))


def suffixes(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """lang, suffix and n: the words from each place on, up to the longest phrase, a rare pair or the end of the piece.

    ``frequent`` is the filter of frequent pairs.  Suffixes of one word are left
    out.  Equal ones are counted together as far as a task meets them side by side.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, lang, key, names in _parts(batches):
            goes_on = words.follows
            goes_on[1:] &= _is_set(shared.value, _place(mix(key[:-1]) + key[1:]))
            at = np.flatnonzero(goes_on[1:])
            stops = np.append(np.flatnonzero(~goes_on), len(words))
            stop = np.minimum(stops[np.searchsorted(stops, at, "right")], at + LONGEST)
            run = key[at]
            for step in range(1, LONGEST):
                more = at + step < stop
                run[more] = mix(run[more]) + key[at[more] + step]
            _, first, n = np.unique(run, return_index=True, return_counts=True)
            at, stop = at[first], stop[first]
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(lang[at])), words.strings(words.start[at], words.end[stop - 1]), pa.array(n)],
                ["lang", "suffix", "n"])

    return texts.mapInArrow(cut, "lang string, suffix string, n long")


def grouped(found: DataFrame, most: int = GROUP_ROWS) -> tuple[DataFrame, list[DataFrame]]:
    """``found`` with ``prefix``, the fewest first words that at most ``most`` suffixes share, and ``depth``, their number.

    Suffixes that are equal in all words stay together however many they are.
    Prefixes that had to be split come back as tables of lang, phrase and n,
    since no single group holds all of their suffixes.
    """
    found = found.withColumn("prefix", F.substring_index("suffix", " ", 1)).withColumn("depth", F.lit(1))
    tops = []
    for words in range(2, LONGEST + 1):
        shared = found.where(F.col("depth") == words - 1).groupBy("lang", "prefix").agg(F.count("*").alias("rows"), F.sum("n").alias("n"))
        crowded = stored(shared.where(F.col("rows") > most).drop("rows"), "crowded-prefixes")
        if crowded.isEmpty():
            break
        tops.append(crowded.withColumnRenamed("prefix", "phrase"))
        found = found.join(crowded.select("lang", "prefix", F.lit(True).alias("split")), ["lang", "prefix"], "left")
        found = (found.withColumn("prefix", F.when(F.col("split"), F.substring_index("suffix", " ", words)).otherwise(F.col("prefix")))
                 .withColumn("depth", F.when(F.col("split"), words).otherwise(F.col("depth"))).drop("split"))
    return found, tops[1:]  # the first ones are single words


def _read_subtrees(least: int):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves = pa.Table.from_batches(batches) if (batches := [b for b in batches if len(b)]) else None
        if leaves is None:
            return
        leaves = leaves.group_by(["lang", "suffix", "depth"]).aggregate([("n", "sum")]).combine_chunks()
        split = pc.split_pattern(leaves["suffix"].combine_chunks(), " ")
        coded, langs = split.flatten().dictionary_encode(), leaves["lang"].combine_chunks().dictionary_encode()
        lengths = pc.list_value_length(split).to_numpy()
        words = np.full((len(leaves), LONGEST + 1), -1, np.int32)
        words[:, 0] = langs.indices
        row = np.repeat(np.arange(len(leaves)), lengths)
        words[row, 1 + _spread(np.zeros(len(lengths), np.int64), lengths)] = coded.indices
        order = np.lexsort(words.T[::-1])
        words, n, top = words[order], leaves["n_sum"].to_numpy()[order], leaves["depth"].to_numpy()[order]
        new = np.ones(len(words), bool)  # whether a leaf differs from the one before within the first words
        new[1:] = words[1:, 0] != words[:-1, 0]
        for depth in range(1, LONGEST + 1):
            new[1:] |= words[1:, depth] != words[:-1, depth]
            if depth == 1:
                continue
            first = np.flatnonzero(new)
            total = np.add.reduceat(n, first)
            whole = (words[first, depth] >= 0) & (top[first] <= depth)  # other prefixes have leaves elsewhere
            first, total = (x[whole & (total >= least)] for x in (first, total))
            text = [coded.dictionary.take(pa.array(words[first, d])) for d in range(1, depth + 1)]
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(words[first, 0])), pc.binary_join_element_wise(*text, " "), pa.array(total)],
                ["lang", "phrase", "n"])

    return read


def phrase_counts(texts: DataFrame, words: DataFrame, least: int = LEAST_COUNT, most: int = GROUP_ROWS) -> DataFrame:
    """lang, phrase and n of all phrases of two to five words that occur ``least`` times."""
    often = F.col("n") >= least
    pairs = pair_counts(texts, frequent_filter(words.where(often)))
    found = stored(suffixes(texts, frequent_filter(pairs.where(often))), "suffixes")
    tasks = found.count() // most + 1
    groups, tops = grouped(found, most)
    dealt = groups.select("lang", "suffix", "depth", "n").repartition(tasks, "lang", F.expr("substring_index(suffix, ' ', depth)"))
    counted = dealt.mapInArrow(_read_subtrees(least), "lang string, phrase string, n long")
    return reduce(DataFrame.unionByName, [top.where(often) for top in tops], counted)


def _parts_of(phrase: str) -> Column:
    """All runs of two words or more of a phrase that are shorter than the phrase."""
    words = F.split(phrase, " ")

    def runs(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - length + 1)
        return F.when(F.size(words) > length, F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " ")))

    return F.array_distinct(F.flatten(F.array_compact(F.array(*[runs(n) for n in range(2, LONGEST)]))))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED, most: int = GROUP_ROWS) -> DataFrame:
    """The phrases of each language that are bound most closely, best first.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  A text is cut
    at punctuation and line ends, and phrases lie within one piece.  A phrase of
    ``a`` occurrences is split into two parts that occur ``l`` and ``r`` times
    among the ``n`` words of its language, where that gives the lowest
    ``score``: 1000 times how much more often the parts meet than by chance,
    rounded down.  A phrase that never occurs outside a longer one is left out.
    Null texts are empty, texts without a language count as ``und``, and
    repeated rows count each time.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = stored(word_counts(texts), "word-counts")
    phrases = stored(phrase_counts(texts, words, least, most), "phrase-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = words.where(F.col("n") >= least).select("lang", "phrase", "n").union(phrases)

    whole = F.max("n").alias("longer")
    within = phrases.select("lang", "n", F.explode(_parts_of("phrase")).alias("phrase")).groupBy("lang", "phrase").agg(whole)
    alone = phrases.join(within, ["lang", "phrase"], "left").where("longer is null or longer < n").select("lang", "phrase", F.col("n").alias("a"))

    size = F.size(F.split("phrase", " "))
    cuts = alone.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
                       F.expr("substring_index(phrase, ' ', k - size(split(phrase, ' ')))").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    score = F.expr("cast(1000 as decimal(18,0))") * exact["a"]
    cuts = cuts.join(totals, "lang").withColumn("top", score * exact["n"]).withColumn("bottom", exact["l"] * exact["r"])
    worst = F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(worst).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of all are among the best of each share, so no language has to be sorted as a whole.
    share = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    scored = scored.withColumn("rank", share).where(F.col("rank") <= reported).withColumn("rank", rank)
    return scored.where(F.col("rank") <= reported).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
