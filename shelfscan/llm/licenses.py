"""Licence detection through a positional index of rare words.

Each known notice is indexed by the few of its words that are rarest in the
corpus, with their places in the notice.  Every indexed word of a document is
looked up; where several stand at the distances
that a notice gives them, that notice is a candidate, and it is accepted if its
mandatory key phrase stands in its place.  Where key phrases overlap, the first one
wins, so that a lesser or Affero licence isn't taken for the general one that its name ends in.  Notices that
open a full licence text are indexed like those that refer to it.  Plain licence names count wherever
they stand.  The index has a fixed size, so it is broadcast and no document text is shuffled.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.decontamination import words_of
from shelfscan.llm.tables import row_key, stored


class Notice(NamedTuple):
    """A licence notice, and the phrase of it that must stand word for word."""

    label: str
    text: str
    key: str


NOTICES = (
    Notice("agpl-3.0", "under the terms of the GNU Affero General Public License version 3", "affero general public license"),
    Notice("agpl-3.0", "GNU Affero General Public License Version 3, 19 November 2007", "affero general public license"),
    Notice("apache-2.0", "Apache License Version 2.0, January 2004", "apache license version 2"),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "source and binary forms"),
    Notice("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution 4"),
    Notice("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "cc by nc 4"),
    Notice("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", "cc by sa 4"),
    Notice("gpl-2.0", "licensed under the GNU General Public License, version 2", "general public license version 2"),
    Notice("gpl-2.0", "GNU General Public License Version 2, June 1991", "general public license version 2"),
    Notice("gpl-3.0", "GNU General Public License Version 3, 29 June 2007", "general public license version 3"),
    Notice("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", "general public license version 3"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose", "use copy modify and or distribute"),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License", "lesser general public license"),
    Notice("lgpl", "GNU Lesser General Public License Version 2.1, February 1999", "lesser general public license"),
    Notice("lgpl", "GNU Lesser General Public License Version 3, 29 June 2007", "lesser general public license"),
    Notice("mit", "Released under the MIT License", "mit license"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy", "hereby granted free of charge"),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license v 2"),
    Notice("mpl-2.0", "Mozilla Public License Version 2.0", "mozilla public license version 2"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
)
# Licence names that count by themselves.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Words indexed for each notice, and the share of them that must be in place.
INDEXED, IN_PLACE = 5, 0.6
# Confidence in a bare licence name.
NAME_SCORE = 0.5


def notice_words(text: str) -> list[str]:
    return re.findall(r"[0-9a-z]+", text.lower())


def place_of(phrase: list[str], words: list[str]) -> int:
    """Where ``phrase`` starts in ``words``."""
    return next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)


def index_rows(document_counts: dict[str, int]) -> list[tuple]:
    """The index: ``word, notice, label, offset, key_offset, key, indexed`` for names and notices."""
    rows = [(name.split()[0], -1, label, 0, 0, name, 1) for name, label in NAMES.items()]
    for number, notice in enumerate(NOTICES):
        words = notice_words(notice.text)
        key_at = place_of(notice.key.split(), words)
        rare = sorted(set(words), key=lambda w: (document_counts.get(w, 0), w))[:INDEXED]
        rows += [(w, number, notice.label, i, key_at, notice.key, len(rare)) for w in rare for i in [words.index(w)]]
    return rows


def small_words(text: Column) -> Column:
    """Words of a text in lower case; notices have ASCII letters only, for which this is exact."""
    return words_of(F.lower(text.cast("string")))


def licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, names, n_names, first_word, last_word, notices, score`` for every row of ``docs``.

    ``names`` are the labels of licence names found, ``n_names`` the number of
    their places, of which ``first_word`` and ``last_word`` are the first and last
    start in words (NULL if none).  ``notices`` are the labels of the notices found.  ``score``
    is the largest share of a notice's indexed words in place, at least
    ``NAME_SCORE`` for a name, 0 if nothing is found.  A NULL text is empty;
    repeated rows get equal results.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("key"))
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for n in NOTICES for w in notice_words(n.text)})])
    words = rows.select("key", "id", small_words(F.col("text")).alias("words"))
    held = stored(words.select("key", "id", F.size("words").alias("n_words"), F.array_intersect("words", vocabulary).alias("held")), "licence-words")
    counts = held.select(F.explode("held").alias("word")).groupBy("word").count().collect()  # one row for each notice word at most
    schema = "word string, notice int, label string, offset int, key_offset int, key_phrase string, indexed int"
    index = spark.createDataFrame(index_rows({r["word"]: r["count"] for r in counts}), schema)

    start = F.col("at") - F.col("offset")
    key_length = F.size(F.split("key_phrase", " "))
    key_start = start + F.col("key_offset")
    in_place = F.when(key_start >= 0, F.concat_ws(" ", F.slice("words", key_start + 1, key_length)) == F.col("key_phrase"))
    places = stored(
        words.select("key", "words", F.posexplode("words").alias("at", "word"))
        .join(F.broadcast(index), "word")
        .select("key", "word", "notice", "label", "indexed", start.alias("start"), key_start.alias("key_start"), key_length.alias("key_length"), F.coalesce(in_place, F.lit(False)).alias("verified")),
        "licence-places",
    ).distinct()
    name_places = places.filter("notice < 0 AND verified").groupBy("key").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.min("start").alias("first_word"),
        F.max("start").alias("last_word"),
        F.sort_array(F.collect_set("label")).alias("names"),
    )
    # One row for each notice and place where it stands in a document.
    earlier = Window.partitionBy("key").orderBy("key_start").rangeBetween(Window.unboundedPreceding, -1)
    notices = (
        places.filter("notice >= 0")
        .groupBy("key", "notice", "label", "start", "key_start", "key_length", "indexed")
        .agg(F.count(F.lit(1)).alias("n"), F.max("verified").alias("verified"))
        .withColumn("share", F.col("n") / F.col("indexed"))
        .filter(F.col("verified") & (F.col("share") >= IN_PLACE))
        .withColumn("taken", F.max(F.col("key_start") + F.col("key_length")).over(earlier))
        .filter("taken IS NULL OR taken <= key_start")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("label")).alias("notices"), F.max("share").alias("share"))
    )
    none = F.array().cast("array<string>")
    found = name_places.join(notices, "key", "full")
    return held.join(found, "key", "left").select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("long"),
        F.coalesce("names", none).alias("names"),
        F.coalesce("n_names", F.lit(0)).alias("n_names"),
        F.col("first_word").cast("long"),
        F.col("last_word").cast("long"),
        F.coalesce("notices", none).alias("notices"),
        F.greatest(F.coalesce("share", F.lit(0.0)), F.when(F.col("n_names") > 0, NAME_SCORE).otherwise(0.0)).alias("score"),
    )


def documents_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence names and notices in every document under ``base_dir``."""
    found = licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
    every = F.sort_array(F.array_union("names", "notices"))
    return found.select(
        "doc_id", "n_words", F.col("n_names").alias("n_base"), "first_word", "last_word",
        F.array_join("names", ",").alias("base_labels"), F.array_join(every, ",").alias("labels"), "score",
    )
