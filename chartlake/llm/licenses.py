"""License notices in texts, found by diagonal voting.

Every run of ``GRAM_WORDS`` words is joined by hash to its places in short
template texts.  Hits of one template that lie on the same diagonal (place in
the text minus place in the template) belong to one copy of it; inserted or
lost words move the rest of a copy to a neighbouring diagonal, so close ones
are merged.  A merged group counts when it holds enough of the template.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that must stand word for word, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening sentences of public license notices, which may be changed slightly.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
    "the Free Software Foundation": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
}
#: What stands between words: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM_WORDS = 2
#: Diagonals this close are one copy of a notice.
MERGED_DIAGONALS = 3
#: Share of a notice's word pairs that a copy must hold.
NOTICE_SHARE = 0.8


def lower_words(text: Column) -> Column:
    """Words of a text, A-Z lower-cased; a null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _grams(words: Column) -> Column:
    """Each word with the next one; the last word has none."""
    return F.arrays_zip(words.alias("word"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("next"))


def _template_grams(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = [F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.lit(text).alias("text"))
            for i, (text, label, exact) in enumerate(
                [(*x, True) for x in phrases.items()] + [(*x, False) for x in notices.items()])]
    words = (docs.sparkSession.range(1).select(F.inline(F.array(*rows)))
             .withColumn("words", lower_words(F.col("text"))).withColumn("grams", F.size("words") - 1))
    return (words.select("template", "label", "exact", "grams", F.posexplode(_grams(F.col("words"))).alias("place", "gram"))
            .where("gram.next IS NOT NULL")
            .select("template", "label", "exact", "grams", "place", F.xxhash64("gram.word", "gram.next").alias("hash"),
                    F.col("gram.word").alias("t_word"), F.col("gram.next").alias("t_next")))


def find_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License labels of every text.

    ``phrases`` and ``notices`` map a text of at least two words to its label;
    they default to :data:`PHRASES` and :data:`NOTICES`.  A phrase counts where
    all its words follow each other, a notice where a copy holds at least
    ``NOTICE_SHARE`` of its word pairs.

    Returns for each row of ``docs`` its ``doc_id``, ``n_words``, ``n_base`` (places
    of phrases), ``first_word`` and ``last_word`` (smallest and largest word index
    where a phrase starts, null without one), ``base_labels`` and ``labels`` (of
    phrases; of both; distinct, sorted, joined by commas) and ``score``, the
    largest share of a template found.  Other columns are not read.  Null and
    empty texts have no words and score 0.  Repeated rows give equal results.
    """
    templates = _template_grams(docs, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    grams = (texts.select("doc_id", "text_key", lower_words(F.col("text")).alias("words"))
             .select("doc_id", "text_key", F.posexplode(_grams(F.col("words"))).alias("at", "gram"))
             .select("doc_id", "text_key", "at", F.col("gram.word").alias("word"), F.col("gram.next").alias("next"))
             .withColumn("hash", F.xxhash64("word", "next")))
    small = sum(map(len, [*(phrases or PHRASES), *(notices or NOTICES)])) < 1_000_000
    hits = (grams.join(F.broadcast(templates) if small else templates, "hash").where("word = t_word AND next = t_next")
            .select("doc_id", "text_key", "template", "label", "exact", "grams", "place", (F.col("at") - F.col("place")).alias("diagonal"))
            .distinct())
    copy = ["doc_id", "text_key", "template", "label", "exact", "grams"]
    votes = hits.groupBy(*copy, "diagonal").agg(F.collect_set("place").alias("places"))
    along = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -1_000_000).over(along) > MERGED_DIAGONALS)
    spans = (votes.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(along))
             .groupBy(*copy, "copy").agg(F.min("diagonal").cast("long").alias("start"),
                                         F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held"))
             .withColumn("share", F.col("held") / F.col("grams"))
             .where(F.when(F.col("exact"), F.col("held") == F.col("grams")).otherwise(F.col("share") >= NOTICE_SHARE)))
    base = lambda column: F.when(F.col("exact"), F.col(column))
    joined = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    found = spans.groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.count(base("start")).alias("n_base"), F.min(base("start")).alias("first_word"), F.max(base("start")).alias("last_word"),
        joined(base("label")).alias("base_labels"), joined(F.col("label")).alias("labels"), F.max("share").alias("score"))
    counted = texts.select("doc_id", "text_key", F.size(lower_words(F.col("text"))).cast("long").alias("n_words"))
    return (counted.join(found, counted.doc_id.eqNullSafe(found.found_id) & (counted.text_key == found.found_key), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
