"""From raw documents to packed training sequences, stage by stage.

Every stage works on what the one before it kept.  Its result is written to the
shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import order_minhash, outliers, packing, quality_model, repeated_passages
from shoplake.llm.storage import stored
from shoplake.sources.tables import read_table

#: Documents whose chance of being good is lower are rejected.
LEAST_QUALITY = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = quality_model.fit(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_model.with_score(docs, model, score_col="_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def usual_statistics(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the fixed limits and lie near their language and source."""
    return outliers.judge(docs).where("kept").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every class of near copies.

    Rows are numbered first, so repeated rows count as copies, and rows that only
    share their ``doc_id``, or have none, are told apart.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    copies = order_minhash.near_duplicates(rows, id_col="_row").where(~F.col("kept")).select("_row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand more than once; documents without any keep their text as it is."""
    cut = repeated_passages.without_repeats(docs, keep=("lang", "source"))
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents that are left and pack them into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", usual_statistics),
    ("near duplicates", one_of_each),
    ("repeated passages", without_shared_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
