"""Corpus operators on small made-up texts, against plain versions of the same rules."""

import hashlib
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm import (
    byte_bpe, components, fingerprints, hidden_markov, order_minhash, outliers, packing, page_text, quality_model,
    repeated_passages, suffix_runs, text_arrays,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARIES = os.environ["TOKENIZER_DIR"]


def _prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeéou"), rng.integers(2, 7))) for _ in range(n))


PASSAGE = _prose(900, 60)
TEXTS = {
    1: _prose(1, 300), 2: _prose(1, 300), 3: _prose(1, 300) + " one more word",  # copies and a near copy
    4: _prose(4, 40) + "\n" + PASSAGE + "\n" + _prose(5, 50), 5: PASSAGE + " " + _prose(6, 90),  # a shared passage
    6: "", 7: None, 8: "word", 9: " \t\n ", 10: "la " * 200, 11: _prose(11, 30) + "\n" + _prose(11, 30),
    12: "x" * 5000, 13: "日本語 のテキスト " * 30, 14: _prose(14, 5000), 15: "a  b \n\n c   d",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k == 8 else "en", "s", "clash", 1) for k, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id string, part int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_words_and_anchors_match_plain_python():
    block = next(text_arrays.blocks(pa.array(["ab cd", "", "ef", " ab\x0bcd ", None, "ab"])))
    words = text_arrays.words(block)
    found = [bytes(block.data[a:b]).decode() for a, b in zip(words.start, words.end)]
    assert found == ["ab", "cd", "ef", "ab", "cd", "ab"] and words.text.tolist() == [0, 0, 2, 3, 3, 5]
    values = np.random.default_rng(0).integers(0, 5, 50).astype(np.uint64) << np.uint64(40)
    assert text_arrays.leftmost_least(values, 7).tolist() == [i + int(np.argmin(values[i : i + 7])) for i in range(44)]


def test_packing_round_trip(docs, empty):
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken")
    rows = packing.pack(docs, path, length=64).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(VOCABULARIES, "byte_bpe_50k.json"))
    for key, text in TEXTS.items():
        own = rows[rows.doc_id == key].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all()
        assert sequence.length.sum() in (1, 2, 4, 8, 16, 32, 64)
    assert packing.pack(empty, path).count() == 0


def test_curve_moves_one_step_at_a_time():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    place = packing.hilbert(grid, 3)
    assert sorted(place) == list(range(512))
    assert np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(axis=1).max() == 1


def test_fingerprints_follow_document_order(docs, empty):
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    keys = sorted(TEXTS)
    for key, after in zip(keys, keys[1:] + keys[:1]):
        text, following = TEXTS[key] or "", TEXTS[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[key].n_chars == len(text)
    assert rows[1].fingerprint == rows[2].fingerprint and rows[1].near_next == 1.0
    assert rows[2].near_next > 0.9 and rows[3].near_next < 0.1 and rows[6].near_next == 1.0
    assert fingerprints.compare_with_next(empty).count() == 0


def test_page_text_by_markup_and_by_difference(spark):
    article = ("<html><head><title>t</title><script>'</p>'</script></head><body><nav>menu</nav><div class='cookie-notice'>ok</div><article>"
               "<h1>A &amp; B</h1><p>one <b>two</b>\n three<p>fo<i>ur</i><aside>see also</aside><section id=comments><p>reader</section>"
               "</article><footer>end</footer>")
    template = "<div>Shop of wonders</div><p>{}</p><div>All prices in euros</div>"
    rows = [(1, "http://a.example/x/1", article), (2, "http://b.example/p/1", template.format("red lamp")),
            (3, "http://b.example/p/2", template.format("blue lamp")), (4, None, None), (5, "x", ""), (6, "http://c.example/", "<p>cut <b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.main_text(pages).collect()}
    assert found == {1: "A & B one two three four", 2: "red lamp", 3: "blue lamp", 4: "", 5: "", 6: "cut"}
    assert page_text.main_text(pages.limit(0)).count() == 0
    assert len(page_text.shared_lines(list("abcbdab"), list("bdcaba"))) == 4


def test_names_of_page_parts(spark):
    """Names that merely hold an aside's word keep their text, and a page may leave out any closing tag."""
    pages = {
        "<head><title>t</title><meta charset=utf-8><body><article><p>text</article>": "text",
        "<article class='post related'><p class='ad-hoc'>one<p id=share-price>two<div class='ad-slot'>buy</div></article>": "one two",
        "<article><p>text</article><article class='comment odd'>reader</article><article class=related>teaser</article>": "text",
        "<main><div class='site-footer'>a</div><div class='top_ad_2'>b</div><p class='notice-period'>c</main>": "c",
    }
    for html, text in pages.items():
        assert " ".join(page_text.page_lines(html)[0]) == text


def test_pages_are_compared_with_the_nearest_that_differs(spark):
    """Made-up pages of one large host, many of them copies; the texts must not depend on the partitions."""
    page = "<div>Shop</div><p>{}</p><div>Prices in euros</div>"
    items = [i // 7 for i in range(60)] + [3] * 20
    rows = [(i, f"https://shop.example/{item:03}/{i:03}", page.format(f"lamp {item}")) for i, item in enumerate(items)]
    rows += [(100, "https://alone.example/", page.format("x")), (101, None, page.format("y")), (101, None, page.format("y"))]
    want = sorted([(i, f"lamp {item}") for i, item in enumerate(items)] + [(i, f"Shop {x} Prices in euros") for i, x in ((100, "x"), (101, "y"), (101, "y"))])
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    partitions = "spark.sql.shuffle.partitions"
    before = spark.conf.get(partitions)
    for n in (1, 7):
        spark.conf.set(partitions, n)
        assert sorted((r.page_id, r.text) for r in page_text.main_text(pages.repartition(n)).collect()) == want
    spark.conf.set(partitions, before)


def test_lines_beside_an_article_are_compared_too(spark):
    """Made-up pages whose headline stands before the article, below a line of the template; both articles share a line."""
    page = "<div>Daily news</div><h1>{0}</h1><article><p>{0} today<p>More soon</article><nav>{0}</nav>"
    rows = [(1, "https://news.example/1", page.format("Rain")), (2, "https://news.example/2", page.format("Snow")),
            (3, "https://alone.example/", page.format("Wind"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.main_text(pages).collect()} == {
        1: "Rain Rain today More soon", 2: "Snow Snow today More soon", 3: "Wind today More soon"}


def test_merge_gives_sorted_strings_with_their_common_prefix():
    rng = np.random.default_rng(2)
    runs = [sorted({bytes(rng.choice([97, 98], rng.integers(0, 9)).tolist()) for _ in range(30)}) for _ in range(5)]
    out = list(suffix_runs.merged([suffix_runs.decoded(*suffix_runs.front_coded(r)) for r in runs]))
    assert [x[1] for x in out] == sorted(itertools.chain(*runs))
    assert all(len(os.path.commonprefix([a[1], b[1]])) == b[0] for a, b in zip(out, out[1:]))


def test_earlier_bytes_match_brute_force(docs, empty, monkeypatch):
    monkeypatch.setattr(suffix_runs, "PART_BYTES", 4000)
    found = {r.doc_id: r for r in suffix_runs.without_earlier_bytes(docs.drop("part")).collect()}
    first: dict[bytes, int] = {}
    for key in sorted(TEXTS):
        data = (TEXTS[key] or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], key) < key:
                gone[i : i + 50] = [True] * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        row = found[key]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(data), sum(gone), spans, kept)
    assert suffix_runs.without_earlier_bytes(empty).count() == 0


def _without_passages(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Words, removed words and kept text of each document, by a table of all 35-word windows."""
    words = {k: WORD.findall(t or "") for k, t in texts.items()}
    places = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    out = {}
    for key, w in words.items():
        gone = [False] * len(w)
        for i in range(len(w) - 34):
            if places[tuple(w[i : i + 35])] > 1:
                gone[i : i + 35] = [True] * 35
        out[key] = len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)
    return out


def test_repeated_passages_match_brute_force(docs, empty, monkeypatch):
    for most in (repeated_passages.TREE_STRETCHES, 2, 0):  # phrases in subtrees, in both ways, and all by full prefixes
        monkeypatch.setattr(repeated_passages, "TREE_STRETCHES", most)
        found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.without_repeats(docs).collect()}
        assert found == _without_passages(TEXTS)
    assert repeated_passages.without_repeats(empty).count() == 0


def test_passages_around_a_phrase_in_a_third_of_all_documents(spark, monkeypatch):
    """Ten to sixty common words with other words around them, which no subtree takes."""
    common = _prose(77, 60).split()
    texts = {i: " ".join([_prose(1000 + i, 30), *(common[i % 5 : 10 + i % 50] if i % 3 == 0 else []), _prose(5000 + i % 290, 40)]) for i in range(300)}
    monkeypatch.setattr(repeated_passages, "TREE_STRETCHES", 20)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.without_repeats(docs).collect()}
    assert found == _without_passages(texts) and sum(f[1] for f in found.values()) > 1000


def test_near_copies_share_a_class(docs, empty):
    found = {r.doc_id: r for r in order_minhash.near_duplicates(docs).collect()}
    assert {found[k].class_id for k in (1, 2, 3)} == {1} and [found[k].kept for k in (1, 2, 3)] == [True, False, False]
    assert found[4].class_id == 4 and found[5].class_id == 5 and found[14].kept
    assert {found[k].class_id for k in (6, 7, 9)} == {6}
    assert order_minhash.near_duplicates(empty).count() == 0


def test_pairs_within_a_template_family_are_all_found(spark):
    # Made-up texts: 100 pairs of near copies that all share one template.
    template, rows = _prose(700, 158), []
    for i in range(100):
        own = _prose(1000 + i, 22)
        rows += [(2 * i, f"{template} {own} {_prose(3000 + i, 20)}"), (2 * i + 1, f"{template} {own} {_prose(5000 + i, 20)}")]
    found = order_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {k: k - k % 2 for k, _ in rows}


def test_alignment_keeps_the_order():
    a = np.arange(100, dtype=np.uint64)
    assert order_minhash.aligned_similarity(a, a) == 1
    assert order_minhash.aligned_similarity(a, np.concatenate([a[50:], a[:50]])) < 0.5


def test_components_find_the_least_node(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (9, 3), (5, 6), (6, 5), (7, 7), (None, 4)], "a long, b long")
    assert {(r.node, r.component) for r in components.components(edges).collect()} == {(2, 1), (3, 1), (9, 1), (6, 5)}


def test_byte_pairs_match_the_reference_library(spark, docs):
    path = os.path.join(VOCABULARIES, "byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(path))}
    library = tiktoken.Encoding("same", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    odd = ["  a   b \n\n c  ", "a \x85 d\x1c e", "<|endoftext|> don't 123", "\U0001f600▁ Ġ", "\x00 \x01"]
    texts = docs.select("text").union(spark.createDataFrame([(x,) for x in odd], "text string"))
    for r in texts.withColumn("ids", byte_bpe.encode("text", path)).withColumn("back", byte_bpe.decode("ids", path)).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_counts_match_plain_rules_and_outliers_go(spark, docs, empty):
    usual = spark.createDataFrame([(100 + i, _prose(100 + i, 80 + i), "en", "s", None, 0) for i in range(60)], docs.schema)
    noisy = " ".join(x + "###" for x in _prose(500, 90).split())
    rows = docs.union(usual).union(spark.createDataFrame([(99, noisy, "en", "s", None, 0)], docs.schema))
    found = {r.doc_id: r for r in outliers.judge(rows, keep=("doc_id", "grp")).collect()}
    for key, text in TEXTS.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        again = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)} if len(words) < 1000 else set()
        expected = (len(words), sum(map(len, words)), 0, len(lines) - len(set(lines)), len(again))
        row = found[key]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    assert all(found[100 + i].kept for i in range(60)) and not found[99].kept and not found[10].kept
    assert outliers.judge(empty).count() == 0


def test_classifier_learns_from_labels(spark, docs, empty):
    rows = [(i, _prose(i, 60) if i % 2 else " ".join(x.upper() + "!!" for x in _prose(i, 60).split()), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = table.where("doc_id < 150").select("doc_id", "quality").union(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int"))
    model = quality_model.fit(table, labels)
    held_out = quality_model.with_score(table.where("doc_id >= 150"), model).collect()
    assert np.mean([(r.quality_score > 0.5) == (r.quality == 1) for r in held_out]) > 0.95
    assert all(0 <= r.quality_score <= 1 for r in quality_model.with_score(docs, model).collect())
    assert quality_model.with_score(empty, quality_model.fit(table, labels.limit(0))).count() == 0


def test_likelihood_is_exact(docs, empty):
    rng, k = np.random.default_rng(0), hidden_markov.STATES
    model = hidden_markov.Model(rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), rng.dirichlet(np.ones(hidden_markov.CLASSES), k),
                                np.empty(0, np.int64), np.ones(hidden_markov.CLASSES))
    classes = [3, 5, 7, 3]
    paths = itertools.product(range(k), repeat=4)
    chance = sum(model.start[s[0]] * model.emits[s[0], 3] * math.prod(model.moves[s[i - 1], s[i]] * model.emits[s[i], classes[i]] for i in (1, 2, 3))
                 for s in paths)
    assert hidden_markov.log_likelihood(np.array(classes), np.array([0, 4]), model)[0] == pytest.approx(math.log10(chance))

    found = {r.doc_id: r for r in hidden_markov.score(docs.drop("id"), F.col("doc_id") % 5 != 0).collect()}
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    tokens = {key: [*WORD.findall((t or "").translate(lower)), None] for key, t in TEXTS.items()}
    training = [x for key, w in tokens.items() if key % 5 for x in w]
    for key, w in tokens.items():
        base = sum(math.log10((training.count(x) + 1) / (len(training) + len(set(training)) + 1)) for x in w) if len(w) < 500 else found[key].base_score
        row = found[key]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(w), sum(x in set(training) for x in w), len(training))
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert hidden_markov.score(empty, F.lit(True)).count() == 0


def test_expected_counts_equal_sums_over_all_paths():
    rng, k = np.random.default_rng(1), hidden_markov.STATES
    model = hidden_markov.Model(rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), rng.dirichlet(np.ones(hidden_markov.CLASSES), k), None, None)
    texts = [[3, 5, 3], [7], [5, 0]]
    start, moves, emits, likelihood = np.zeros(k), np.zeros((k, k)), np.zeros((k, hidden_markov.CLASSES)), 0.0
    for text in texts:
        paths = list(itertools.product(range(k), repeat=len(text)))
        chances = np.array([model.start[s[0]] * math.prod(model.moves[a, b] for a, b in zip(s, s[1:])) * math.prod(model.emits[a, c] for a, c in zip(s, text))
                            for s in paths])
        likelihood += math.log(chances.sum())
        for path, share in zip(paths, chances / chances.sum(), strict=True):
            start[path[0]] += share
            for a, b in zip(path, path[1:]):
                moves[a, b] += share
            for a, c in zip(path, text):
                emits[a, c] += share
    classes, bounds = np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    found = hidden_markov.expected_counts(*hidden_markov.side_by_side(classes, bounds), model)
    for got, want in zip(found, (start, moves, emits, likelihood), strict=True):
        assert np.allclose(got, want, rtol=1e-4)


def test_training_ends_when_no_step_helps(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "LEAST_GAIN", 2e-4, raising=False)  # ends sooner on so little text
    # Made-up texts in two alphabets, and many copies of one of them.
    rows = [(_prose(i, 60) if i % 2 else _prose(i, 60).translate(str.maketrans("abcdeéou", "klmnpqrs")),) for i in range(60)]
    texts = spark.createDataFrame(rows, "text string")
    texts = spark.createDataFrame(rows + [tuple(texts.orderBy(F.xxhash64("text")).first())] * 400, "text string")
    counts = texts.mapInArrow(hidden_markov._word_counts, "word long, ending long, n long")
    model = hidden_markov.fit(texts, counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))
    words, ending, bounds = hidden_markov._tokens(next(text_arrays.blocks(texts.toArrow()["text"])))
    classes = hidden_markov._classes(words, ending, model.frequent)
    better = hidden_markov._improved(model, *hidden_markov.expected_counts(*hidden_markov.side_by_side(classes, bounds), model)[:3])
    now, then = (hidden_markov.log_likelihood(classes, bounds, m).sum() for m in (model, better))
    assert then - now < 4e-4 * abs(now)
