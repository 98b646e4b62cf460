"""Exact byte-level deduplication by a distributed merge sort of suffixes.

A byte goes if it lies in a 50-byte string that also starts in an earlier
document.  Documents are dealt to parts.  Each part sorts its suffixes into
runs, front-codes them (a suffix repeats only what it does not share with the
one before) and sends every run to the task of its slot, which merges the runs
of all parts.  The merge is a loser tree that knows how long a prefix each head
shares with the last output, so it never compares a known prefix again.

Sorting a suffix for every byte would move each byte fifty times, so the
runs are made sparse first.  The 26-byte phrase with the least hash anchors a window;
equal windows have equal anchors, and only anchors that occur in several parts
send a suffix.  It starts at the anchor and carries the few bytes before it
that its windows need.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import text_arrays as ta
from shoplake.llm.storage import bound_batches

#: Bytes of a repeated string, and of the phrase that anchors it.
WINDOW, PHRASE = 50, 26
#: Text bytes of a part; there are as many slots for merging as parts.
PART_BYTES = 6 << 20
#: Separates a suffix from the bytes before its anchor; no UTF-8 text holds it.
BEFORE = b"\xff"
#: A document without an id comes after all others.
LAST = np.iinfo(np.int64).max


class _Stretches:
    """All stretches of a part: windows in a row that share an anchor."""

    def __init__(self, texts: pa.Array, ids: pa.Array):
        self.blocks = list(ta.blocks(texts))
        documents = ids.cast(pa.int64()).fill_null(LAST).to_numpy()
        columns = []
        for number, block in enumerate(self.blocks):
            n = len(block.data) - WINDOW + 1
            if n < 1:
                continue
            phrases = ta.run_hashes(ta._BYTE_CODES[block.data], PHRASE)
            anchor = ta.leftmost_least(phrases, WINDOW - PHRASE + 1)
            whole = np.ones(n, bool)
            for cut in block.offsets[1:-1].tolist():
                whole[max(0, cut - WINDOW + 1) : max(0, cut)] = False
            start = np.flatnonzero(whole)
            anchor = anchor[start]
            new = np.ones(len(start), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
            at = np.flatnonzero(new)
            first, last, anchor = start[at], start[np.append(at[1:], len(start)) - 1] if len(at) else start, anchor[at]
            name = ta.mix(ta.span_hashes(block.data, first, last + WINDOW) + (last - first).astype(np.uint64))
            text = np.searchsorted(block.offsets, first, "right") - 1 + block.first
            columns.append((np.full(len(at), number), first, last, anchor, phrases[anchor], name, text))
        empty = (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),)
        self.block, self.first, self.last, self.anchor, self.phrase, self.name, self.text = map(np.concatenate, zip(empty, *columns, strict=True))
        self.document = documents[self.text]


def _slot(phrase: np.ndarray, slots: int) -> np.ndarray:
    """Slots are ranges of the hash, so a sorted list falls into one piece for each."""
    return ((phrase >> ta.U(32)) * ta.U(slots) >> ta.U(32)).astype(np.int64)


def _packed(values: np.ndarray) -> bytes:
    """Sorted numbers as differences, equal bytes side by side, which compress well."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return zlib.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def front_coded(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """What each of some sorted strings shares with the one before, the length of its rest, and all rests."""
    shared, rests, before = [], [], b""
    for s in strings:
        k = common(before, s, 0)
        shared.append(k)
        rests.append(s[k:])
        before = s
    return np.array(shared, np.uint16), np.array([len(r) for r in rests], np.uint16), b"".join(rests)


def common(a: bytes, b: bytes, known: int) -> int:
    """Length of the longest common prefix of two strings that share ``known`` bytes at least."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def decoded(shared: np.ndarray, sizes: np.ndarray, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """Undo ``front_coded``: every string with what it shares with the one before."""
    at, s = 0, b""
    for k, size in zip(shared.tolist(), sizes.tolist(), strict=True):
        s = s[:k] + rests[at : at + size]
        at += size
        yield k, s


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs by a loser tree; yields what a string shares with the last, the string and its run.

    A head's known prefix is what it shares with the last output.  Of two heads
    the one with the longer known prefix is less, without a look at the strings;
    only equal prefixes are compared, and from their end on.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [None] * leaves
    known = [-1] * leaves
    for r, run in enumerate(runs):
        known[r], heads[r] = next(run, (-1, None))
        known[r] = min(known[r], 0)

    def winner(a: int, b: int) -> tuple[int, int]:
        if known[a] != known[b] or heads[a] is None:
            return (a, b) if known[a] > known[b] else (b, a)
        x, y = heads[a], heads[b]
        k = common(x, y, known[a])
        if x[k : k + 1] > y[k : k + 1]:
            a, b = b, a
        known[b] = k
        return a, b

    losers, level = [0] * leaves, list(range(leaves))
    while len(level) > 1:
        base, up = len(level) // 2, []
        for i in range(base):
            won, losers[base + i] = winner(level[2 * i], level[2 * i + 1])
            up.append(won)
        level = up
    best = level[0]
    while heads[best] is not None:
        yield known[best], heads[best], best
        known[best], heads[best] = next(runs[best], (-1, None))
        node = (leaves + best) >> 1
        while node:
            best, losers[node] = winner(best, losers[node])
            node >>= 1


def _covered(family: list[tuple[bytes, list[tuple[int, int]]]]) -> Iterator[tuple[int, bytes, int]]:
    """Which windows of each stretch start in an earlier document, for stretches with one anchor phrase.

    ``family`` has the distinct stretches with the runs and documents that hold
    them; yields run, stretch text and a bit for each window.
    """
    texts = []
    for s, holders in family:
        suffix, before = s.split(BEFORE)
        texts.append((before + suffix, holders))
    if len(texts) == 1:
        text, holders = texts[0]
        least = min(d for _, d in holders)
        every = (1 << len(text) - WINDOW + 1) - 1
        yield from ((run, text, every) for run, document in holders if document > least)
        return
    earliest: dict[bytes, int] = {}
    for text, holders in texts:
        least = min(d for _, d in holders)
        for t in range(len(text) - WINDOW + 1):
            window = text[t : t + WINDOW]
            earliest[window] = min(least, earliest.get(window, LAST))
    for text, holders in texts:
        starts = [earliest[text[t : t + WINDOW]] for t in range(len(text) - WINDOW + 1)]
        for run, document in holders:
            bits = sum(1 << t for t, d in enumerate(starts) if d < document)
            if bits:
                yield run, text, bits


def without_earlier_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove all bytes that lie in a 50-byte string which also starts in a document with a smaller id.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept`` (the remaining bytes) and ``kept_sha256``.  Strings are judged on the
    input.  A null text counts as empty.  Ids are whole numbers; rows with the
    same id do not remove each other, and rows without an id come last.
    """
    bound_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    parts = max(1, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id", F.length("text")), F.lit(parts))).groupBy("part")

    def anchors(table: pa.Table) -> pa.Table:
        phrase = np.unique(_Stretches(table["text"], table["id"].combine_chunks()).phrase)
        ends = np.searchsorted(_slot(phrase, parts), np.arange(parts + 1))
        part = table["part"][0].as_py()
        found = [(s, part, _packed(phrase[a:b])) for s, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if b > a]
        return pa.Table.from_pylist([dict(zip(("slot", "part", "data"), x, strict=True)) for x in found], runs)

    def shared(table: pa.Table) -> pa.Table:
        lists = [_unpacked(d) for d in table["data"].to_pylist()]
        every = np.sort(np.concatenate(lists))
        every = np.unique(every[1:][every[1:] == every[:-1]])
        wanted = [_packed(x[np.isin(x, every, assume_unique=True)]) for x in lists]
        return pa.table({"slot": table["slot"], "part": table["part"], "data": pa.array(wanted, pa.binary())})

    def suffixes(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(answers) or not len(table):
            return runs.empty_table()
        s = _Stretches(table["text"], table["id"].combine_chunks())
        wanted = np.sort(np.concatenate([_unpacked(d) for d in answers["data"].to_pylist()]))
        at = np.flatnonzero(np.isin(s.phrase, wanted))
        at = at[np.lexsort((s.document[at], s.name[at]))]
        at = at[np.append(True, s.name[at][1:] != s.name[at][:-1])] if len(at) else at  # the first document of each stretch
        at = at[np.argsort(s.block[at], kind="stable")]
        strings, number, data = [], -1, b""
        for b, first, last, anchor in zip(*(x[at].tolist() for x in (s.block, s.first, s.last, s.anchor)), strict=True):
            if b != number:
                number, data = b, s.blocks[b].data.tobytes()
            strings.append(data[anchor : last + WINDOW] + BEFORE + data[first:anchor])
        slot, document = _slot(s.phrase[at], parts), s.document[at]
        out = []
        by_slot = np.argsort(slot, kind="stable")
        for own in np.split(by_slot, np.flatnonzero(np.diff(slot[by_slot])) + 1) if len(at) else []:
            own = sorted(own.tolist(), key=strings.__getitem__)
            lengths, sizes, rests = front_coded([strings[i] for i in own])
            data = len(own).to_bytes(8, "little") + document[own].tobytes() + lengths.tobytes() + sizes.tobytes() + rests
            out.append({"slot": int(slot[own[0]]), "part": table["part"][0].as_py(), "data": zlib.compress(data, 1)})
        return pa.Table.from_pylist(out, runs)

    def merge(table: pa.Table) -> pa.Table:
        sources, documents = [], []
        for data in map(zlib.decompress, table["data"].to_pylist()):
            n = int.from_bytes(data[:8], "little")
            documents.append(iter(np.frombuffer(data, np.int64, n, 8).tolist()))
            sources.append(decoded(np.frombuffer(data, np.uint16, n, 8 + 8 * n), np.frombuffer(data, np.uint16, n, 8 + 10 * n), data[8 + 12 * n :]))
        texts: list[list[bytes]] = [[] for _ in sources]
        masks: list[list[int]] = [[] for _ in sources]
        family: list[tuple[bytes, list[tuple[int, int]]]] = []

        def settle() -> None:
            if len(family) > 1 or family and len(family[0][1]) > 1:
                for run, text, bits in _covered(family):
                    texts[run].append(text)
                    masks[run].append(bits)
            family.clear()

        for known, string, run in merged(sources):
            if known < PHRASE:
                settle()
            holder = run, next(documents[run])
            if family and known == len(string) == len(family[-1][0]):
                family[-1][1].append(holder)
            else:
                family.append((string, [holder]))
        settle()
        out = []
        for part, found, bits in zip(table["part"].to_pylist(), texts, masks, strict=True):
            ends = np.cumsum([0, *map(len, found)])
            data = np.frombuffer(b"".join(found), np.uint8)
            name = ta.mix(ta.span_hashes(data, ends[:-1], ends[1:]) + (np.diff(ends) - WINDOW).astype(np.uint64))
            out.append({"slot": 0, "part": part, "data": name.tobytes() + np.array(bits, np.uint64).astype(np.uint32).tobytes()})
        return pa.Table.from_pylist(out, runs)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        s = _Stretches(table["text"], table["id"].combine_chunks())
        found = [(np.frombuffer(d, np.uint64, len(d) // 12), np.frombuffer(d, np.uint32, len(d) // 12, len(d) // 12 * 8)) for d in answers["data"].to_pylist()]
        bits = np.zeros(len(s.name), np.uint32)
        if found and len(bits):
            name, mask = (np.concatenate(x) for x in zip(*found, strict=True))
            if len(name):
                order = np.argsort(name)
                name, mask = name[order], mask[order]
                at = np.minimum(np.searchsorted(name, s.name), len(name) - 1)
                bits = np.where(name[at] == s.name, mask[at], 0).astype(np.uint32)
        # Windows that repeat within this part: only their first document keeps them.
        _, where, times = np.unique(s.phrase, return_inverse=True, return_counts=True)
        own = np.flatnonzero(times[where] > 1)
        starts, hashes = [], []
        for number, block in enumerate(s.blocks):
            mine = own[s.block[own] == number]
            if len(mine):
                size = s.last[mine] - s.first[mine] + 1
                step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                starts.append(np.stack([np.repeat(mine, size), step]))
                hashes.append(ta.run_hashes(ta._BYTE_CODES[block.data], WINDOW)[np.repeat(s.first[mine], size) + step])
        if starts:
            (stretch, step), h = np.concatenate(starts, axis=1), np.concatenate(hashes)
            order = np.lexsort((s.document[stretch], h))
            h, document = h[order], s.document[stretch[order]]
            new = np.append(True, h[1:] != h[:-1])
            least = document[np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))]
            later = order[document > least]
            np.bitwise_or.at(bits, stretch[later], np.left_shift(np.uint32(1), step[later].astype(np.uint32)))
        columns: list[list] = [[], [], [], []]
        for number, block in enumerate(s.blocks):
            mine = np.flatnonzero((s.block == number) & (bits > 0))
            marks = np.zeros(len(block.data) + 1, np.int32)
            for t in range(WINDOW - PHRASE + 1):
                start = s.first[mine[(bits[mine] >> np.uint32(t)) & np.uint32(1) > 0]] + t
                np.add.at(marks, start, 1)
                np.add.at(marks, start + WINDOW, -1)
            gone = np.cumsum(marks[:-1]) > 0
            for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True):
                out = gone[a:b]
                columns[0].append(b - a)
                columns[1].append(int(out.sum()))
                columns[2].append(int(np.count_nonzero(out[1:] & ~out[:-1]) + (b > a and bool(out[0]))))
                columns[3].append(block.data[a:b][~out].tobytes())
        digest = [hashlib.sha256(k).hexdigest() for k in columns[3]]
        return pa.table({"id": table["id"], **dict(zip(("n_bytes", "n_removed", "n_spans"), (pa.array(c, pa.int64()) for c in columns), strict=False)),
                         "kept": pa.array(columns[3], pa.binary()), "kept_sha256": digest})

    runs = pa.schema([("slot", pa.int64()), ("part", pa.int64()), ("data", pa.binary())])
    run = "slot long, part long, data binary"
    several = dealt.applyInArrow(anchors, run).groupBy("slot").applyInArrow(shared, run)
    sorted_runs = dealt.cogroup(several.groupBy("part")).applyInArrow(suffixes, run)
    earlier = sorted_runs.groupBy("slot").applyInArrow(merge, run)
    fields = f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return dealt.cogroup(earlier.groupBy("part")).applyInArrow(cut, fields).withColumnRenamed("id", id_col)
