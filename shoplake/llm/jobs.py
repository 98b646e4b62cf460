"""Corpus jobs over whole tables: each takes ``(spark, tables_dir)`` and returns one DataFrame.

They apply the operators of this package with their production settings and
add digests, so that a result can be checked without moving texts around.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    byte_bpe, collocations, fingerprints, hidden_markov, license_scan, order_minhash, outliers, packing, page_text, quality_model, repeated_passages, suffix_runs,
)
from shoplake.llm.storage import bound_batches
from shoplake.sources.tables import read_table


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus that is kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprints.compare_with_next(read_table(spark, tables_dir, "documents"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    text = page_text.main_text(read_table(spark, tables_dir, "pages"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def earlier_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that an earlier document holds in a string of 50, and what is left without them."""
    return suffix_runs.without_earlier_bytes(read_table(spark, tables_dir, "documents")).drop("kept")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    bound_batches(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document before and after all passages that stand twice are removed."""
    cut = repeated_passages.without_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and its links to different texts."""
    return order_minhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def statistical_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether the fixed limits and its group's spread keep it."""
    judged = outliers.judge(read_table(spark, tables_dir, "documents"), keep=("doc_id",))
    details = ["n_capitals", "distance"]
    return judged.select(*[c for c in judged.columns if c not in details], *details)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is good, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~_held_out(5, 0))
    scored = quality_model.with_score(docs, quality_model.fit(docs, labels), score_col="score")
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document under a hidden Markov model that learned from six sevenths of them."""
    held_out = _held_out(7, 2)
    scores = hidden_markov.score(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words are bound most closely."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document and where the naming phrases stand."""
    return license_scan.labelled(read_table(spark, tables_dir, "documents"))
