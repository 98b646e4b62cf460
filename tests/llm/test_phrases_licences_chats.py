"""Phrase mining, licence scans and chat repair on small made-up rows, against plain versions of the same rules."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplake.llm import collocations, conversation_repair, license_scan

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts():
    rng = random.Random(5)
    words = ["The", "the", "of", "New", "York", "é", "Éa", "x" * 300, "日本"] + [f"w{i}" for i in range(40)]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for _ in range(n)), lang)
            for n in (1, 5, 80, 400) for lang in ("en", "de", None, "en")]
    return rows + [("in New York City " * 30, "en"), ("in New York City " * 30, "en"), ("", "en"), (None, None), (" \t.", "xx"), ("word", "fr")]


def _plain_collocations(rows, least, reported):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= f[p[i:j]]}
        ranked = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:reported], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, reported, most", [(3, 1000, 100_000), (4, 7, 600)])
def test_phrases_match_plain_counts(spark, least, reported, most):
    """The small group size splits common first words, and even whole phrases, over several groups."""
    docs = spark.createDataFrame(_texts(), "text string, lang string").select("*", F.lit(1).alias("n"), F.lit("x").alias("phrase"))
    found = collocations.collocations(docs, least, reported, most)
    assert sorted(map(tuple, found.collect())) == _plain_collocations(_texts(), least, reported)


def test_no_phrases_without_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


LICENCE_TEXTS = [
    (1, "All rights reserved. ALL Rights-reserved, cc by cc by"), (1, "x cc-by"), (2, None), (3, ""), (4, "cc"), (5, "under the MIT License"),
    (6, "word " * 5000 + "GNU General Public License"), (None, "Éall rights reserved by"), (7, "all rights all rights reserved"),
    (8, "Permission is hereby granted, quite free of charge, to any person obtaining a copy of this software and associated "
        "documentation, to deal in the Software without any restriction"), (9, "permission is granted to any person"),
]


def test_phrases_are_found_wherever_they_stand(spark):
    docs = spark.createDataFrame(LICENCE_TEXTS, "doc_id long, text string").select("*", F.lit(0).alias("row"), F.lit("").alias("label"))
    got = sorted(map(repr, map(tuple, license_scan.labelled(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect())))
    want = []
    for key, text in LICENCE_TEXTS:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [(i, label) for i in range(len(words)) for label, phrase in license_scan.PHRASES
                  if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        want.append(repr((key, len(words), len(places), min(starts, default=None), max(starts, default=None),
                          ",".join(sorted({label for _, label in places})))))
    assert got == sorted(want)


def test_notices_are_found_despite_changed_words(spark):
    docs = spark.createDataFrame(LICENCE_TEXTS, "doc_id long, text string")
    found = {r.doc_id: r for r in license_scan.labelled(docs.where("doc_id > 1")).collect()}
    assert found[8].labels == "mit" and 0.6 <= found[8].score < 1
    assert found[5].labels == "mit" and found[5].score == 1
    assert found[9].labels == "" and found[2].score == 0
    assert license_scan.labelled(docs.limit(0)).count() == 0


def _cheapest(turns):
    """The least cost and edits, found by taking partial repairs in order of cost and edits."""
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(waiting)
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        wanted = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 5, edits + "I", i, wanted))
        if i < len(turns):
            heapq.heappush(waiting, (cost + 2, edits + "D", i + 1, last))
            role, extra = turns[i].lower(), 5 * turns[i].isupper()
            if role != "-":
                heapq.heappush(waiting, (cost + extra + 1, edits + "R", i + 1, wanted))
                if role == wanted or role == "s" and not last:
                    heapq.heappush(waiting, (cost + extra, edits + "K", i + 1, role))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(3)
    for _ in range(1500):
        turns = "".join(rng.choice("suaxSUAX-uaua") for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 9, 17, 40])))
        assert conversation_repair.best_edits(turns) == _cheapest(turns)


# Made-up chats for this test.
CHATS = [
    (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Why?"),
    (2, None, None, None), (2, 5, "system", "Be kind."), (3, 0, "assistant", "Cut off in the"), (None, 0, "user", "No id."),
]


def test_repaired_chats(spark):
    rows = spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("x"))
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in conversation_repair.repair(rows, ids).collect()}
    assert set(got) == {1, 2, 3, 9, None}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 0, 1, 4, "KKDD")
    assert one.repaired_sha256 == hashlib.sha256(b"user:Hi there.\nassistant:Hello!").hexdigest()
    assert [(t.role, t.text) for t in one.turns] == [("user", "Hi there."), ("assistant", "Hello!")]
    assert (got[2].blank, got[2].illegal, got[2].gaps, got[2].audit) == (1, 1, 0, "DD")
    assert (got[3].truncated, got[3].audit) == (1, "D") and got[None].audit == "D"
    assert (got[9].cost, got[9].audit, got[9].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    assert conversation_repair.repair(rows.limit(0)).count() == 0
