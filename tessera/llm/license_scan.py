"""License notices in documents, found by the diagonals that shared word runs lie on.

Every run of a few words in a document that also occurs in a template votes for a diagonal: the
place where the template would have to start. A diagonal with all votes is a verbatim copy. Where
words were added or left out, the votes lie on neighbouring diagonals, which are merged, and the
span they cover is compared with the template.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that name a license wherever their words stand one after the other: (label, phrase).
LICENSE_PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Standard notices of common licenses, which are also found with a few words changed.
LICENSE_NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
]

#: Words of one run.
RUN_WORDS = 3
#: Words by which two diagonals of one span may be apart.
NEIGHBOURS = 3
#: Template words up to which their runs are sent to all executors.
BROADCAST_WORDS = 1_000_000

_BETWEEN = "".join(chr(i) for i in range(128) if not chr(i).isalnum())
_END = "\n"  # never part of a word


def words_of(text: Column) -> Column:
    """The words of a text: longest runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    inner = F.translate(F.btrim(F.coalesce(text, F.lit("")), F.lit(_BETWEEN)), ascii_uppercase, ascii_lowercase)
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))


def _run_hash(words: str, start: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(F.col(words), start + i) for i in range(size)])


def find_templates(
    df: DataFrame, templates: Sequence[tuple[str, str]], least_share: float = 0.9, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_words, spans) of every row; ``spans`` are the places of the ``templates`` in its text.

    ``templates`` are pairs of a label and a text of at least ``RUN_WORDS`` words. A span is (label,
    template, first_word, words, share): ``template`` is its place in the list, ``first_word`` counts
    the text's words from 0, and ``share`` is the number of words in common over those of the longer
    side. Verbatim copies have share 1 and are all listed, also where they overlap; others need
    ``least_share``. A NULL text is empty: no words, no spans. Repeated rows each give a row, a NULL
    id stays NULL, and other columns are not read.
    """
    spark = df.sparkSession
    rows = [(-1, 0, 1, [_END])]
    for number, (_, template) in enumerate(templates):
        words = re.findall("[a-z0-9\x80-\U0010ffff]+", template.lower())
        if len(words) < RUN_WORDS:
            raise ValueError(f"a template needs at least {RUN_WORDS} words: {template!r}")
        rows += [(number, at, len(words), words[at : at + RUN_WORDS]) for at in range(len(words) - RUN_WORDS + 1)]
    runs = spark.createDataFrame(rows, "template int, at int, size int, run array<string>")
    runs = runs.withColumn("hash", _run_hash("run", F.lit(0), RUN_WORDS))

    # Every text ends in a mark that is always found: so each row arrives, with its number of words.
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = df.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"), F.concat(words_of(text), F.array(F.lit(_END))).alias("words"))
    placed = texts.select("*", F.posexplode("words").alias("place", "word")).withColumn("hash", _run_hash("words", F.col("place"), RUN_WORDS))
    found = placed.join(F.broadcast(runs) if len(rows) <= BROADCAST_WORDS else runs, "hash")
    found = found.where(F.slice("words", F.col("place") + 1, RUN_WORDS) == F.col("run"))

    row, diagonal = ["id", "digest"], (F.col("place") - F.col("at")).alias("diagonal")
    votes = found.groupBy(*row, "template", "size", diagonal).agg(F.array_sort(F.collect_set("at")).alias("at"), F.count("*").alias("times"))
    in_order = Window.partitionBy(*row, "template").orderBy("diagonal")
    whole = (F.col("template") < 0) | (F.size("at") == F.col("size") - RUN_WORDS + 1)
    votes = votes.withColumn("whole", whole).withColumn("before", F.lag("diagonal").over(in_order)).withColumn("whole_before", F.lag("whole").over(in_order))
    fresh = F.col("whole") | F.coalesce(F.col("whole_before") | (F.col("diagonal") - F.col("before") > NEIGHBOURS), F.lit(True))
    spans = votes.withColumn("span", F.sum(fresh.cast("int")).over(in_order)).groupBy(*row, "template", "size", "span").agg(
        F.flatten(F.collect_list("at")).alias("at"),
        F.min(F.col("diagonal") + F.col("at")[0]).alias("first"),
        F.max(F.col("diagonal") + F.element_at("at", -1) + RUN_WORDS).alias("end"),
        F.max("times").alias("times"),
    )
    shared = F.size(F.array_distinct(F.flatten(F.transform("at", lambda at: F.sequence(at, at + RUN_WORDS - 1)))))
    spans = spans.withColumn("share", F.least(F.lit(1.0), shared / F.greatest(F.col("size"), F.col("end") - F.col("first"))))

    labels = F.array(*[F.lit(label) for label, _ in templates]).cast("array<string>")
    span = F.struct(
        F.get(labels, "template").alias("label"), "template", F.col("first").cast("long").alias("first_word"),
        (F.col("end") - F.col("first")).cast("long").alias("words"), "share",
    )
    kept = (F.col("template") >= 0) & (F.col("share") >= least_share)
    ends = F.col("template") < 0
    documents = spans.groupBy(*row).agg(
        F.max(F.when(ends, F.col("first"))).cast("long").alias("n_words"), F.max(F.when(ends, F.col("times"))).alias("times"),
        F.array_sort(F.collect_list(F.when(kept, span))).alias("spans"),
    )
    return documents.select(F.col("id").alias(id_col), "n_words", "spans", F.explode(F.sequence(F.lit(1), "times"))).drop("col")
