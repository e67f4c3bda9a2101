"""How keywords go with trending, for keyword lists of any length.

A keyword is a run of words.  Every text yields its distinct runs of the lengths
that the keywords have, and those are joined with the keywords, so the work per text
does not depend on the number of keywords.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import clean_training
from chartlake.session import materialize


def cleaned_keywords(keywords: DataFrame, column: str = "keyword") -> DataFrame:
    """The distinct keywords as they occur in cleaned texts, without empty ones."""
    return keywords.select(clean_training(column).alias("keyword")).where("keyword <> ''").distinct()


def _runs(words: Column, lengths: Column) -> Column:
    """The distinct runs of words of each of the ``lengths``."""
    run = lambda n: F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.array_distinct(F.flatten(F.transform(F.filter(lengths, lambda n: n <= F.size(words)), run)))


def keyword_mentions(texts: DataFrame, keywords: DataFrame, text: str = "combined_text") -> DataFrame:
    """One row per text and keyword that it holds as whole words: the columns of ``texts``
    other than ``text``, and ``keyword``.  ``keywords`` are cleaned and distinct."""
    lengths = keywords.select(F.size(F.split("keyword", " ")).alias("n")).agg(F.sort_array(F.collect_set("n")).alias("lengths"))
    others = [c for c in texts.columns if c != text]
    split = texts.select(*others, F.split(text, " ").alias("__words"))  # once per text, not once per run
    return split.crossJoin(F.broadcast(lengths)).select(*others, F.explode(_runs(F.col("__words"), F.col("lengths"))).alias("keyword")).join(keywords, "keyword", "left_semi")


def keyword_lift(videos: DataFrame, keywords: DataFrame | None = None) -> DataFrame:
    """Per keyword: the videos that mention it, how many of them trend, their share, and
    that share relative to all videos'.

    ``videos`` has ``combined_text``, ``video_tags`` and ``will_trend``.  Without
    ``keywords`` (a column ``keyword``) all tags in use are taken.  A share without videos,
    and a lift where no video trends, is null."""
    tags = videos.select(F.explode(F.split("video_tags", ",")).alias("keyword")) if keywords is None else keywords
    wanted = materialize(cleaned_keywords(tags), "keywords")
    mentions = keyword_mentions(videos.select("combined_text", "will_trend"), wanted)
    found = mentions.groupBy("keyword").agg(F.count(F.lit(1)).alias("videos"), F.sum("will_trend").cast("bigint").alias("trending_videos"))
    share = videos.agg(F.avg("will_trend")).scalar()
    none = F.lit(0).cast("bigint")
    rate = F.col("trending_videos") / F.nullif(F.col("videos"), F.lit(0))
    return (wanted.join(found, "keyword", "left").select("keyword", F.coalesce("videos", none).alias("videos"), F.coalesce("trending_videos", none).alias("trending_videos"))
            .withColumn("trend_rate", rate).withColumn("lift", F.col("trend_rate") / F.nullif(share, F.lit(0.0))))


def keyword_flags(texts: DataFrame, lexicon: DataFrame, key: str, whole_word: bool = True, text: str = "combined_text") -> DataFrame:
    """Which lexicons each text has a word of: ``key`` and ``lexicon``, each pair once.

    ``lexicon`` (``lexicon``, ``word``) may be of any length.  Words match as whole words,
    else anywhere in the text ('now' in 'know').  For the latter, every distinct run of as
    many words as a keyword has is looked at once, however many texts hold it: a keyword in
    a text begins in the first word of such a run and ends in its last."""
    words = materialize(lexicon.where("word <> ''").select("lexicon", "word", F.size(F.split("word", " ")).alias("n")).distinct(), "lexicon_words")
    rows = texts.select(key, text)
    if whole_word:
        return keyword_mentions(rows, words.select(F.col("word").alias("keyword")).distinct(), text).join(words.withColumnRenamed("word", "keyword"), "keyword").select(key, "lexicon").distinct()
    lengths = words.groupBy("n").agg(F.sort_array(F.collect_set(F.length("word"))).alias("sizes"))
    counts = lengths.agg(F.sort_array(F.collect_set("n")).alias("lengths"))
    split = rows.select(key, F.split(text, " ").alias("__words")).crossJoin(F.broadcast(counts))
    runs = materialize(split.select(key, F.explode(_runs(F.col("__words"), F.col("lengths"))).alias("run")), "word_runs")
    part = lambda size: F.transform(F.sequence(F.lit(1), F.length("run") - size + 1), lambda i: F.substring("run", i, size))
    parts = (runs.select("run").distinct().withColumn("n", F.size(F.split("run", " "))).join(F.broadcast(lengths), "n")
             .select("run", "n", F.explode(F.array_distinct(F.flatten(F.transform(F.filter("sizes", lambda size: size <= F.length("run")), part)))).alias("word")))
    return runs.join(parts.join(words, ["n", "word"]).select("run", "lexicon").distinct(), "run").select(key, "lexicon").distinct()
