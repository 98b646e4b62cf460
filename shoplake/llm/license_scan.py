"""Licence notices in texts, found by letting short runs of words vote for where a notice lies.

Every run of a few words that also stands in a template votes for one diagonal:
its place in the text less its place in the template.  All runs of a notice
vote for the same diagonal, or for neighbouring ones where words were added or
left out.  Neighbouring diagonals are merged, and a span counts if enough of
its template was found.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What separates words, once A to Z are in lower case: all of ASCII but digits and a to z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a run; shorter templates are looked up whole.
RUN = 3
#: Share of a template's runs that a span must hold.
LEAST_SHARE = 0.6
#: One word may be added or left out for so many words of a template.
WORDS_PER_SHIFT = 8

#: Phrases that name a licence by themselves.
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]
#: Usual notices and opening paragraphs of licences.
NOTICES = [
    ("apache-2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by", "Creative Commons Attribution"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("mit", "the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("public-domain", "released into the public domain"),
]


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _runs(table: DataFrame, *keep: str) -> DataFrame:
    """``place``, ``w0`` to ``w2`` for every word of column ``words`` and its followers, and one empty word at the end."""
    later = [F.slice("words", n + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{n}") for n in range(1, RUN)]
    along = F.arrays_zip(F.concat("words", F.array(F.lit(""))).alias("w0"), *later)
    return table.select(*keep, F.posexplode(along).alias("place", "w")).select(*keep, "place", "w.*")


def _run_hash(length: int) -> Column:
    words = [F.col(f"w{i}") for i in range(length)]
    return F.when(words[-1].isNotNull() & (F.col("w0") != ""), F.xxhash64(F.lit(length), *words))


def template_runs(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> DataFrame:
    """Every run of every template, with its place and the number of runs and words of its template.

    A template must have two words at least.  The empty run belongs to no
    template and meets the end of every text.
    """
    listed = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(name).alias("label"), F.lit(text).alias("text"))
                       for i, (name, text) in enumerate(templates)])
    known = spark.range(1).select(F.inline(listed)).select("template", "label", words_of(F.col("text")).alias("words"))
    known = known.withColumn("n_template", F.size("words"))
    runs = _runs(known, "template", "label", "n_template")
    length = F.least("n_template", F.lit(RUN))
    runs = runs.withColumn("run", F.when(length == 2, _run_hash(2)).when(length == RUN, _run_hash(RUN)))
    runs = runs.select("run", "template", "label", F.col("place").alias("at"), (F.col("n_template") - length + 1).alias("n_runs"),
                       "n_template").where("run is not null")
    end = spark.range(1).select(F.lit(0).cast("long"), F.lit(-1), F.lit(None).cast("string"), F.lit(0), F.lit(1), F.lit(0))
    return runs.union(end)


def scan(docs: DataFrame, templates: Sequence[tuple[str, str]], keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The columns ``keep``, ``n_words`` and ``spans`` for every row of ``docs``.

    ``spans`` lists where templates were found, as structs of ``template`` (its
    place in ``templates``), ``label``, ``first_word``, ``last_word`` and
    ``share``, the part of the template's runs found there.  It is 1 for a place
    that holds all words of the template in a row, and each such place of a
    short template is a span of its own.  A null or empty text has no words and
    no spans.  Rows count one by one, so repeated rows give repeated results.
    """
    found = template_runs(docs.sparkSession, templates)
    kept = F.struct(*[F.col(c) for c in keep]).alias("kept")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), kept, words_of(F.col(text_col)).alias("words"))
    runs = F.array(F.when(F.col("w0") == "", 0).otherwise(_run_hash(2)), _run_hash(RUN))
    votes = _runs(texts, "row", "kept").select("row", "kept", "place", F.explode(runs).alias("run")).join(found, "run")
    # A text's votes are few.  Dealt out by text once, they need no further exchange.
    votes = votes.withColumn("diagonal", F.col("place") - F.col("at")).repartition("row")
    diagonals = (votes.groupBy("row", "template", "diagonal")
                 .agg(F.first("kept").alias("kept"), F.first("label").alias("label"), F.first("n_runs").alias("n_runs"),
                      F.first("n_template").alias("n_template"), F.min("place").alias("first"), F.max("place").alias("last"),
                      F.collect_list("at").alias("ats")))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.floor(F.col("n_template") / WORDS_PER_SHIFT)
    merged = (diagonals.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
              .withColumn("span", F.sum("apart").over(along))
              .groupBy("row", "template", "span")
              .agg(F.first("kept").alias("kept"), F.first("label").alias("label"), F.min("first").alias("first_word"),
                   (F.max("last") + F.first(F.least("n_template", F.lit(RUN))) - 1).alias("last_word"),
                   (F.size(F.array_distinct(F.flatten(F.collect_list("ats")))) / F.first("n_runs")).alias("share")))
    span = F.struct("template", "label", "first_word", "last_word", "share")
    is_span = (F.col("template") >= 0) & (F.col("share") >= LEAST_SHARE)
    return (merged.groupBy("row")
            .agg(F.first("kept").alias("kept"), F.max(F.when(F.col("template") < 0, F.col("first_word"))).cast("long").alias("n_words"),
                 F.array_sort(F.collect_list(F.when(is_span, span))).alias("spans"))
            .select("kept.*", "n_words", "spans"))


def labelled(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Licence labels of every document, from the phrases alone and from phrases and notices together.

    ``n_base`` counts all places of :data:`PHRASES`, and ``first_word`` and
    ``last_word`` are the least and the greatest start of one.  ``score`` is the
    greatest share of a template that was found.
    """
    found = scan(docs, [*PHRASES, *NOTICES], keep)
    found = found.withColumn("base", F.filter("spans", lambda s: s["template"] < len(PHRASES)))
    starts = F.transform("base", lambda s: s["first_word"].cast("long"))

    def names(spans: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    best = F.array_max(F.transform("spans", lambda s: s["share"]))
    return found.select(*keep, "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), names("base").alias("base_labels"), names("spans").alias("labels"),
                        F.coalesce(best, F.lit(0.0)).alias("score"))
