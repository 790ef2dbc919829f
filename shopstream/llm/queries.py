"""Each corpus operator over a folder's tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import (decontamination, lexical, line_duplicates, near_duplicates, nearest, page_text, personal_data, pieces, quality,
                            repeated_passages, repetition, toxicity, whitening)
from shopstream.sources.tables import read_table

#: Labelled documents that the toxicity models learn from at most.
TOXICITY_SAMPLE = 20_000
#: Kinds that toxic texts are grouped into, as their labels name none.
TOXIC_KINDS = 2
#: Documents that make a line boilerplate.
LINE_DOCUMENTS = 10


def toxicity_chain(spark: SparkSession, sf_dir: str) -> toxicity.Chain:
    """A chain over kinds of toxic texts and toxicity at large, from a fixed-size sample of the labelled documents."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").dropna()
    sample = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TOXICITY_SAMPLE))
    labelled = read_table(spark, sf_dir, "documents").select("doc_id", "text").join(sample, "doc_id").select("text", "toxic")
    return toxicity.train_chain(labelled, ["toxic"], kinds=TOXIC_KINDS)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(doc_id, item_id, edits, start, end) of the benchmark passages that documents hold."""
    return decontamination.find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    found = page_text.extract_pages(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by kind and then start, joined by commas."""
    kind = F.array(*map(F.lit, personal_data.KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, counts and a digest of the spans of the exact rules, and all spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train_trees(docs), keep=["doc_id"])
    base = F.filter("spans", lambda s: s["base"])
    of_kind = lambda i: F.size(F.filter(base, lambda s: s["kind"] == i)).cast("long")
    counts = [of_kind(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the chance of each toxicity category and whether it is toxic."""
    return toxicity.rate_toxicity(read_table(spark, sf_dir, "documents"), toxicity_chain(spark, sf_dir), keep=["doc_id"])


def piece_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return pieces.read_model(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_ids(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Per document, the ids of its pieces by the model file `model` and whether they decode to the same text."""
    encoded = pieces.encode_texts(read_table(spark, sf_dir, "documents"), piece_model(model), keep=["doc_id"], check=True)
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), "same_text")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, a quality score; a third of the labelled documents is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return quality.score_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), held_out)


def boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its lines, how many of them are boilerplate, and a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    kept = line_duplicates.drop_recurring_lines(docs, LINE_DOCUMENTS, keep_first=False)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, what the repetition rules count and their verdict."""
    return repetition.apply_repetition_rules(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the smallest doc_id among its near duplicates."""
    return near_duplicates.near_duplicate_classes(read_table(spark, sf_dir, "documents")).select("doc_id", "class_id")


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The passages to take out of documents because an earlier one holds them."""
    return repeated_passages.repeated_passages(read_table(spark, sf_dir, "documents")).drop("text_id")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per embedding and principal component, its whitened value, with measures of the fit."""
    found = whitening.whiten(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"))
    each = found.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
                       F.get("explained", "at").alias("explained"), "identity_error")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the greatest inner products."""
    found = nearest.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.withColumnRenamed("id", "vec_id")


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every benchmark item, the ten documents that match its terms best."""
    return lexical.best_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
