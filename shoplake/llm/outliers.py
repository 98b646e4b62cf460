"""Quality rules: text statistics, two fixed limits, and robust outliers.

A document's statistics are compared with those of its language and source by
the minimum covariance determinant: the centre and covariance of the most
compact three quarters of the group.  They are found by concentration steps.
Each step ranks the group by Mahalanobis distance and estimates anew from the
near part.  A step is two aggregations over all rows, so a group of any size is
spread over the cluster and only its sums meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplake.llm import text_arrays as ta
from shoplake.llm.storage import bound_batches, stored

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
SYMBOLS = b"#*$%&|<>"
#: Words of a repeated window, and the two fixed limits.
WINDOW, LEAST_WORDS, MOST_REPEATED = 8, 20, 0.30
#: Share of a group that the estimates rest on, and the number of concentration steps.
CORE, STEPS = 0.75, 3
#: Chance that a document of a normally spread group is rejected.
REJECTED = 1e-9
#: Spread that every statistic is granted, as if each group held ``PRIOR`` more rows of it.
#: In the order of ``_vector``: log word length, log symbols per word, shares of repeated lines, repeated words, capitals.
GRANTED, PRIOR = (0.08, 0.06, 0.08, 0.06, 0.05), 30
P = len(GRANTED)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two bounds."""
    before = np.concatenate([[0], np.cumsum(flags)])
    return before[bounds[1:]] - before[bounds[:-1]]


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal an earlier entry, and which equal any other."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return later, shared


def _counts(block: ta.Block) -> list[np.ndarray]:
    data, w = block.data, ta.words(block)
    h = ta.span_hashes(data, w.start, w.end)
    inside = np.zeros(len(data), bool)
    inside[:] = ta._IS_WORD[data]
    leads = (data & 0xC0) != 0x80

    cuts = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, block.offsets]))
    start, end = cuts[:-1], cuts[1:].copy()
    end -= data[end - 1] == 10
    text = np.searchsorted(block.offsets, start, "right") - 1
    full = _sums(inside, cuts) > 0
    start, end, text = start[full], end[full], text[full]
    lines, _ = _seen_before(ta.span_hashes(data, start, end) ^ ta.mix(text.astype(np.uint64)))

    covered = np.zeros(len(h), bool)
    if len(h) >= WINDOW:
        whole = w.text[WINDOW - 1 :] == w.text[: len(h) - WINDOW + 1]
        at = np.flatnonzero(whole)
        _, shared = _seen_before(ta.run_hashes(h, WINDOW)[at] ^ ta.mix(w.text[at].astype(np.uint64)))
        steps = np.zeros(len(h) + 1, np.int64)
        steps[at[shared]] += 1
        steps[at[shared] + WINDOW] -= 1
        covered = np.cumsum(steps[:-1]) > 0
    return [
        np.diff(w.bounds), _sums(inside & leads, block.offsets), _sums(_SYMBOL[data], block.offsets),
        np.bincount(text[lines], minlength=len(block)), _sums(covered, w.bounds), _sums(_CAPITAL[data], block.offsets),
    ]


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Words, their characters, symbols, repeated lines, repeated words and capitals of each text; null counts as empty."""
    parts = [_counts(block) for block in ta.blocks(texts)]
    columns = [np.concatenate([p[i] for p in parts]) if parts else np.empty(0) for i in range(len(COUNTS))]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)


def _vector() -> list[Column]:
    """The transformed statistics; pseudo-counts keep short texts from looking extreme."""
    words = F.col("n_words") + 20.0
    return [
        F.log((F.col("word_chars") + 100.0) / words),
        F.log1p(F.col("n_symbols") / words),
        F.col("n_dup_lines") / (F.col("n_words") / 10 + 10.0),
        F.col("n_repeat_words") / words,
        F.col("n_capitals") / (F.col("word_chars") + 100.0),
    ]


def _chi2_below(x: float, k: float) -> float:
    """Chance that a chi-squared variable with ``k`` degrees of freedom is at most ``x``."""
    term = total = 1 / (k / 2)
    n = k / 2
    while term > total * 1e-16:
        n += 1
        term *= x / 2 / n
        total += term
    return total * math.exp(-x / 2 + k / 2 * math.log(x / 2) - math.lgamma(k / 2))


def chi2_limit(above: float, k: float) -> float:
    """The value that a chi-squared variable exceeds with chance ``above``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if 1 - _chi2_below(mid, k) > above else (low, mid)
    return high


#: The near part of a normal group varies less than all of it, by this factor.
_CORE_FACTOR = CORE / _chi2_below(chi2_limit(1 - CORE, P), P + 2)


def _estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from its sums."""
    granted = np.diag(np.square(GRANTED))
    for sums in batches:
        out = []
        for r in sums.itertuples(index=False):
            centre = np.array([getattr(r, f"s{i}") for i in range(P)]) / r.n
            square = np.array([[getattr(r, f"s{min(i, j)}_{max(i, j)}") for j in range(P)] for i in range(P)]) / r.n
            spread = (square - np.outer(centre, centre)) * _CORE_FACTOR
            spread = (spread * r.n + granted * PRIOR) / (r.n + PRIOR) + granted * 0.25
            out.append((r.grp, centre.tolist(), np.linalg.inv(spread).ravel().tolist()))
        yield pd.DataFrame(out, columns=["grp", "centre", "inverse"])


def _distance() -> Column:
    d = [F.col(f"x{i}") - F.col("centre")[i] for i in range(P)]
    terms = [d[i] * d[j] * F.col("inverse")[i * P + j] for i in range(P) for j in range(P)]
    return sum(terms[1:], terms[0])


def _fit(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates per ``grp`` from columns x0, x1, ..."""
    sums = [F.count("*").alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in range(P)),
            *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}_{j}") for i in range(P) for j in range(i, P))]
    kind = "grp string, centre array<double>, inverse array<double>"
    middle = rows.groupBy("grp").agg(*(F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(P)))
    inverse = [1 / GRANTED[i] ** 2 if i == j else 0.0 for i in range(P) for j in range(P)]
    fitted = middle.select("grp", F.array(*(f"m{i}" for i in range(P))).alias("centre"),
                           F.array(*map(F.lit, inverse)).alias("inverse"))
    for _ in range(STEPS):
        far = rows.join(fitted, "grp").withColumn("far", _distance()).drop("centre", "inverse")
        edge = far.groupBy("grp").agg(F.percentile_approx("far", CORE, 1000).alias("edge"))
        near = far.join(edge, "grp").where(F.col("far") <= F.col("edge"))
        # A few numbers for each group; stored so that the next step does not repeat this one.
        fitted = stored(near.groupBy("grp").agg(*sums).mapInPandas(_estimates, kind), "spread")
    return fitted


def judge(docs: DataFrame, text_col: str = "text", by: tuple[str, ...] = ("lang", "source"),
          keep: tuple[str, ...] | None = None) -> DataFrame:
    """Add the counts, ``base_failed``, ``distance`` and ``kept`` to every document.

    ``base_failed`` marks texts of under 20 words and those of which over 30 % of
    the words lie in repeated windows.  The rest are kept unless their squared
    distance from their group exceeds what a normal group would show once in
    ``1 / REJECTED``.  Null and empty texts fail the base rule; a null language
    or source is a group of its own.  ``keep`` names the columns to return.
    """
    bound_batches(docs.sparkSession)
    own = [c for c in docs.columns if keep is None or c in keep]
    names = [f"_own{i}" for i in range(len(own))]
    group = F.to_json(F.array(*(F.col(c).cast("string") for c in by))) if by else F.lit("")
    counted = docs.select(*(F.col(c).alias(n) for c, n in zip(own, names, strict=True)), group.alias("grp"),
                          text_counts(F.col(text_col)).alias("counts"))
    rows = counted.select(*names, "grp", "counts.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = stored(rows.select("*", failed.alias("base_failed"), *(x.alias(f"x{i}") for i, x in enumerate(_vector()))), "counts")
    fitted = _fit(rows.where(~F.col("base_failed")).select("grp", *(f"x{i}" for i in range(P))))
    far = rows.join(fitted, "grp", "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= chi2_limit(REJECTED, P))
    return far.select(*(F.col(n).alias(c) for n, c in zip(names, own, strict=True)), *COUNTS, "base_failed", "distance", kept.alias("kept"))
