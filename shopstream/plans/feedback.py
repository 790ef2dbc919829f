"""Feedback text: good and bad words, routed and counted.

Words are extracted with JVM string functions (``regexp_replace``, ``split``,
``array_distinct``) and filtered to the lexicons before ``explode``, so only
lexicon hits are materialised.  Counts use partial aggregation, so a hot
location is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.text import BAD_WORDS, GOOD_WORDS, sentiment_of, words
from shopstream.sources.tables import read_table
from shopstream.sources.topics import write_topic


def read_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feedback_posts", ["seq", "record_key", "feedback", "location"])


def lexicon_words(feedback: DataFrame, key: str, good=GOOD_WORDS, bad=BAD_WORDS,
                  sentiments=("good", "bad")) -> DataFrame:
    """One row per (record, distinct lexicon word): seq, key, word, sentiment."""
    lexicon = [*(good if "good" in sentiments else ()), *(bad if "bad" in sentiments else ())]
    hits = F.filter(words(F.col("feedback")), lambda w: w.isin(*lexicon))
    return (feedback.select("seq", F.col(key).alias("key"), F.explode(hits).alias("word"))
            .withColumn("sentiment", sentiment_of(F.col("word"), good, bad)))


def good_words(feedback: DataFrame, key: str = "record_key") -> DataFrame:
    return lexicon_words(feedback, key, sentiments=("good",)).select("seq", "key", "word")


def split_words(feedback: DataFrame) -> DataFrame:
    """(location, word) rows for the good and bad outputs; other words are dropped."""
    return lexicon_words(feedback, "location")


def location_counts(split: DataFrame) -> DataFrame:
    return (split.where(F.col("key").isNotNull())
            .groupBy(F.col("key").alias("location"), "sentiment")
            .agg(F.count(F.lit(1)).alias("word_count")))


def word_counts(split: DataFrame) -> DataFrame:
    return (split.where(F.col("key").isNotNull())
            .groupBy("word", "sentiment").agg(F.count(F.lit(1)).alias("word_count")))


def feedback_good_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct good words of each feedback row, under the record key."""
    return good_words(read_feedback(spark, tables_dir), "record_key")


def feedback_good_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct good words of each feedback row, keyed by location."""
    return good_words(read_feedback(spark, tables_dir), "location")


def feedback_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(location, word) rows for good and bad words."""
    return split_words(read_feedback(spark, tables_dir))


def feedback_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good and bad word counts per location."""
    return location_counts(feedback_split(spark, tables_dir))


def feedback_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per good and bad word."""
    return word_counts(feedback_split(spark, tables_dir))


def run_feedback(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Word records per sentiment, then per-location and per-word counts."""
    split = feedback_split(spark, tables_dir)
    write_topic(split.where("sentiment = 'good'").select("seq", "key", "word"), out_dir, "feedback-good")
    write_topic(split.where("sentiment = 'bad'").select("seq", "key", "word"), out_dir, "feedback-bad")
    stored = split.sparkSession.read.parquet(f"{out_dir}/feedback-good").withColumn("sentiment", F.lit("good")) \
        .unionByName(split.sparkSession.read.parquet(f"{out_dir}/feedback-bad")
                     .withColumn("sentiment", F.lit("bad")))
    counts = location_counts(stored)
    for s in ("good", "bad"):
        write_topic(counts.where(F.col("sentiment") == s), out_dir, f"feedback-{s}-count")
        write_topic(word_counts(stored).where(F.col("sentiment") == s), out_dir, f"feedback-{s}-count-word")


# ---- DuckDB statements of the same results, used by the tests ----

_WORDS_SQL = """
SELECT seq, {key} AS key, word
FROM (SELECT seq, {key}, unnest(list_distinct(string_split_regex(
        lower(regexp_replace(feedback, '[^a-zA-Z ]', '', 'g')), ' +'))) AS word
      FROM feedback_posts)
WHERE word IN ({words})
"""
_LEX = "'happy', 'good', 'helpful'"
_ALL = "'happy', 'good', 'helpful', 'angry', 'sad', 'bad'"

GOOD_WORDS_SQL = _WORDS_SQL.format(key="record_key", words=_LEX)
GOOD_BY_LOCATION_SQL = _WORDS_SQL.format(key="location", words=_LEX)
SPLIT_SQL = f"""
SELECT seq, key, word, CASE WHEN word IN ({_LEX}) THEN 'good' ELSE 'bad' END AS sentiment
FROM ({_WORDS_SQL.format(key="location", words=_ALL)})
"""
LOCATION_COUNTS_SQL = f"""
SELECT key AS location, sentiment, count(*) AS word_count FROM ({SPLIT_SQL})
WHERE key IS NOT NULL GROUP BY 1, 2
"""
WORD_COUNTS_SQL = f"""
SELECT word, sentiment, count(*) AS word_count FROM ({SPLIT_SQL})
WHERE key IS NOT NULL GROUP BY 1, 2
"""
