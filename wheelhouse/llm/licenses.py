"""Licence statements in texts, found by diagonal voting.

Every run of a few words is joined to the places where known statements have
the same run.  A hit lies on a diagonal: its place in the text less its place
in the statement.  A copied statement gives many hits on one diagonal, and an
inserted or missing word moves the rest to the next, so hits are counted per
diagonal and neighbouring diagonals are taken together.  What they cover is
then measured against the whole statement.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wheelhouse.sources.tables import read_table

#: Label of each phrase that names a licence.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Usual wording of licence statements, each with its label.
STATEMENTS = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("mpl-2.0", "Mozilla Public License, version 2.0"),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc0-1.0", "CC0 1.0 Universal"),
    ("all-rights-reserved", "All rights reserved"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
        " files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy,"
        " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer",
    ),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as"
        " published by the Free Software Foundation",
    ),
)
#: Shorter statements must stand word for word and are found by runs of SHORT_RUN words, others by runs of LONG_RUN.
LONG = 12
SHORT_RUN, LONG_RUN = 2, 4
#: A long statement may have this many words inserted or left out at one place ...
SHIFT = 3
#: ... and counts from this share of equal words on.
SHARE = 0.8

#: What parts words once they are in lower case: every ASCII character but digits and letters.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    number: int
    label: str
    phrase: bool
    words: list[str]

    @property
    def run(self) -> int:
        return SHORT_RUN if len(self.words) < LONG else LONG_RUN


def templates() -> list[Template]:
    """All phrases and statements with their words."""
    known = [(label, True, phrase) for phrase, label in PHRASES.items()] + [(label, False, text) for label, text in STATEMENTS]
    return [Template(i, label, phrase, re.split(GAPS, text.lower())) for i, (label, phrase, text) in enumerate(known)]


def text_words(text: Column) -> Column:
    """Words of ``text`` with their ASCII letters in lower case; none for null.

    Other letters are lowered as well, which no statement can tell: they are ASCII throughout.
    """
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), GAPS), "")


def run_hash(words: Column, place: Column, run: Column) -> Column:
    """Hash of the ``run`` words from ``place`` on."""
    later = [F.when(run == LONG_RUN, F.get(words, place + i)) for i in range(SHORT_RUN, LONG_RUN)]
    return F.xxhash64(run, *[F.get(words, place + i) for i in range(SHORT_RUN)], *later)


def template_runs(spark: SparkSession, known: list[Template]) -> DataFrame:
    """One row for every run of every template: template, at, same (its words) and hash."""
    rows = [(t.number, at, t.run, t.words[at : at + t.run]) for t in known for at in range(len(t.words) - t.run + 1)]
    table = spark.createDataFrame(rows, "template int, at int, run int, same array<string>")
    return table.select("template", "at", "same", run_hash(F.col("same"), F.lit(0), F.col("run")).alias("hash"))


def diagonals(docs: DataFrame, known: list[Template]) -> DataFrame:
    """Per text, template and diagonal, the template places where their runs agree.

    All runs of all texts are joined to the templates, which are few and
    broadcast.  Copies of a row add nothing to a diagonal, so they are merged
    before anything is shuffled.
    """
    places = F.when(F.size("words") >= SHORT_RUN, F.sequence(F.lit(0), F.size("words") - SHORT_RUN))
    runs = docs.select("doc_id", "key", "words", F.explode(places).alias("place"))
    runs = runs.select("*", F.explode(F.array(F.lit(SHORT_RUN), F.lit(LONG_RUN))).alias("run"))
    runs = runs.withColumn("hash", run_hash(F.col("words"), F.col("place"), F.col("run")))
    hits = runs.join(F.broadcast(template_runs(docs.sparkSession, known)), "hash")
    # Not as a plain equality, which would become a join key and cut a slice for every run instead of every hit.
    hits = hits.where(F.coalesce(F.slice("words", F.col("place") + 1, F.col("run")) == F.col("same"), F.lit(False)))
    return hits.groupBy("doc_id", "key", "template", (F.col("place") - F.col("at")).alias("diagonal")).agg(F.collect_set("at").alias("at"))


def spans(votes: DataFrame, known: list[Template]) -> DataFrame:
    """The stretches that hold a template: doc_id, key, template, start, end and score.

    ``score`` is the number of the template's words that are found, over the
    length of the template or of the stretch, whichever is greater.
    """
    of = lambda values: F.get(F.array(*map(F.lit, values)), F.col("template"))
    length, run = of([len(t.words) for t in known]), of([t.run for t in known])
    shift = F.when(length < LONG, 0).otherwise(SHIFT)
    ordered = Window.partitionBy("doc_id", "key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(ordered) > shift, F.lit(True))
    marked = votes.withColumn("apart", apart.cast("int")).withColumn("stretch", F.sum("apart").over(ordered))
    merged = marked.groupBy("doc_id", "key", "template", "stretch").agg(
        F.min(F.col("diagonal") + F.array_min("at")).alias("start"),
        (F.max(F.col("diagonal") + F.array_max("at")) + F.first(run)).alias("end"),
        F.flatten(F.collect_list("at")).alias("at"),
    )
    covered = F.array_distinct(F.flatten(F.transform("at", lambda a: F.sequence(a, a + run - 1))))
    score = F.size(covered) / F.greatest(length, F.col("end") - F.col("start"))
    needed = F.when(length < LONG, 1.0).otherwise(SHARE)
    return merged.withColumn("score", score).where(F.col("score") >= needed).select("doc_id", "key", "template", "start", "end", "score")


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words and ``found``, its licence statements.

    Each entry of ``found`` has the label, whether it is a bare phrase that
    names the licence, the first word and the one after the last (from 0), and
    the score from 0 to 1.  Null, empty and wordless texts hold none.  Repeated
    rows give equal rows, and different texts under one doc_id are kept apart.
    Other columns are ignored; an empty table gives no rows.
    """
    known = templates()
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.unhex(F.md5(text.cast("binary"))).alias("key"), text.alias("text"))
    found = spans(diagonals(rows.select("doc_id", "key", text_words(F.col("text")).alias("words")), known), known)
    of = lambda values: F.get(F.array(*map(F.lit, values)), F.col("template"))
    span = F.struct(
        F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), of([t.label for t in known]).alias("label"),
        of([t.phrase for t in known]).alias("phrase"), "score",
    )
    found = found.groupBy("doc_id", "key").agg(F.array_sort(F.collect_list(span)).alias("found"))
    # Equal rows are counted before they meet what was found, so that none of them fills a task.
    n_words = F.size(text_words(F.col("text")))
    counted = rows.select("doc_id", "key", n_words.cast("long").alias("n_words")).groupBy("doc_id", "key", "n_words").agg(F.count("*").alias("copies"))
    same = counted["doc_id"].eqNullSafe(found["doc_id"]) & (counted["key"] == found["key"])
    joined = counted.join(found, same, "left").select(
        counted["doc_id"], "n_words", F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found"), "copies"
    )
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copy", "copies")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every stored document, and where licences are named."""
    docs = find_licenses(read_table(spark, folder, "documents"))
    named = F.filter("found", lambda s: s["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return docs.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda s: s["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda s: s["start"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )
