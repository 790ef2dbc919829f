"""Passages that recur across documents, found by hashing sentences.

A passage rarely begins where a line does, so a line is cut at its sentence ends as well: the whole sentences
of a repeated passage meet their like wherever it stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.hot_keys import join_groups
from shopstream.llm.storage import stored
from shopstream.llm.texts import as_texts, map_texts, mixed, span_hashes, words

#: A shorter sentence is a common phrase; it counts together with the one after it.
SENTENCE_WORDS = 4
#: Words that consecutive repeated sentences need together to be taken out.
PASSAGE_WORDS = 20
_ENDS = np.frombuffer(b".!?", np.uint8)
#: Quotes and brackets that may close after a sentence's end mark.
CLOSING = ('"', "'", ")", "]", "\u00bb", "\u2019", "\u201d")
_PLACE = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def _end_marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each word ends with an end mark, at most two closing quotes or brackets left aside."""
    ends = ends.copy()
    for _ in range(2):
        size = np.zeros(len(ends), ends.dtype)
        for mark in map(str.encode, CLOSING):
            same = ends - starts > len(mark)
            for i, byte in enumerate(reversed(mark)):
                same &= data[np.maximum(ends - 1 - i, 0)] == byte
            size[same] = len(mark)
        ends -= size
    return np.isin(data[ends - 1], _ENDS)


def sentences(docs: DataFrame, text: str = "text", key: str = "doc_id", least: int = SENTENCE_WORDS) -> DataFrame:
    """(doc_id, text_id, at, start, end, n_words, digest) of each sentence; start and end count code points.

    A sentence ends after a word that ends with a full stop, question or exclamation mark, closing quotes
    and brackets included, and at a line's end. One of fewer than `least` words is joined to the next, if there is one.
    The digest ignores the case of A-Z and the amount of white space.
    """
    def cut(part: pa.Array) -> list[pa.Array]:
        texts = as_texts(part)
        data, found = texts.data, words(texts)
        n = len(found.starts)
        lines = np.append(0, np.cumsum(data == 0x0A))
        points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        last = _end_marks(data, found.starts, found.ends)
        last[:-1] |= lines[found.starts[1:]] > lines[found.ends[:-1]]
        begins = np.append(True, last[:-1])[:n]
        openings = found.first[:-1][found.first[:-1] < n]
        begins[openings] = True
        first = np.flatnonzero(begins)
        begins[first[1:]] = np.diff(first) >= least
        begins[openings] = True
        first = np.flatnonzero(begins)
        sizes = np.diff(np.append(first, n))
        place = (np.arange(n) - np.repeat(first, sizes)) % len(_PLACE)
        hashes = span_hashes(texts, found.starts, found.ends)
        digests = mixed(np.add.reduceat(hashes * _PLACE[place], first)) if n else hashes
        of = np.searchsorted(found.first, first, "right") - 1
        start = points[found.starts[first]] - points[texts.offsets[of]]
        end = points[found.ends[first + sizes - 1]] - points[texts.offsets[of]]
        counts = np.searchsorted(of, np.arange(len(part) + 1)).astype(np.int32)
        at = np.arange(len(first)) - counts[of]
        rows = pa.StructArray.from_arrays([pa.array(x, t) for x, t in (
            (at, pa.int32()), (start, pa.int32()), (end, pa.int32()), (sizes, pa.int32()), (digests.view(np.int64), pa.int64()))],
            ["at", "start", "end", "n_words", "digest"])
        return [pa.ListArray.from_arrays(pa.array(counts), rows)]

    named = docs.select(docs[f"`{key}`"].alias("doc_id"), F.xxhash64(docs[f"`{text}`"].cast("string")).alias("text_id"),
                        docs[f"`{text}`"].alias("text"))
    fields = "sentences array<struct<at:int,start:int,end:int,n_words:int,digest:bigint>>"
    return map_texts(named, cut, fields, keep=["doc_id", "text_id"]).select("doc_id", "text_id", F.inline("sentences"))


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", sentence_words: int = SENTENCE_WORDS,
                      passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, text_id, start, end, n_words, first_doc_id, first_start) of the passages to take out of docs.

    Of equal sentences the earliest stays, in order of doc_id (nulls first) and position; the others go where
    consecutive ones reach `passage_words` words. start and end are code points of the original text, first_*
    tells where the earliest occurrence of the passage's first sentence stands. Rows that repeat a doc_id and
    its text are one document. A null or empty text has no sentences.
    """
    found = stored(sentences(docs, text, key, sentence_words))
    where = F.struct("doc_id", "text_id", "start")
    earliest = stored(found.groupBy("digest").agg(F.count("*").alias("n"), F.min(where).alias("first"), F.max(where).alias("last"))
                      .where("first <> last").select("digest", "n", "first"))
    later = join_groups(found, earliest, "digest", "n").where(~where.eqNullSafe(F.col("first")))
    later = later.dropDuplicates(["doc_id", "text_id", "at"])
    order = Window.partitionBy("doc_id", "text_id").orderBy("at")
    runs = later.withColumn("run", F.col("at") - F.row_number().over(order))
    return (runs.groupBy("doc_id", "text_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_words").alias("n_words"),
                 F.min_by("first", "at").alias("first"))
            .where(F.col("n_words") >= passage_words)
            .select("doc_id", "text_id", "start", "end", "n_words", F.col("first.doc_id").alias("first_doc_id"),
                    F.col("first.start").alias("first_start")))


def without_passages(docs: DataFrame, passages: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """docs with the passages cut out of their texts, and a column `kept_spans` of what stayed: (start, end) in the original."""
    cuts = passages.groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    row = docs.select(F.struct("*").alias("row"), docs[f"`{key}`"].alias("doc_id"), F.coalesce(docs[f"`{text}`"], F.lit("")).alias("text"),
                      F.xxhash64(docs[f"`{text}`"].cast("string")).alias("text_id"))
    same = (row["text_id"] == cuts["text_id"]) & row["doc_id"].eqNullSafe(cuts["doc_id"])
    spans = F.expr("""filter(transform(sequence(0, size(cuts)), i -> struct(
        if(i = 0, 0, get(cuts, i - 1).end) as start, coalesce(get(cuts, i).start, char_length(text)) as end)), s -> s.end > s.start)""")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.char_length("text").alias("end")))
    kept = row.join(cuts, same, "left").select("row", "text", F.when(F.col("cuts").isNull(), whole).otherwise(spans).alias("kept_spans"))
    left = F.expr("array_join(transform(kept_spans, s -> substring(text, s.start + 1, s.end - s.start)), '')")
    columns = [(left if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c.lower() != "kept_spans"]
    return kept.select(*columns, "kept_spans")
