"""Ranked search for the documents that best match texts, skipping those that bounds rule out.

Rare terms count more than common ones, and repeats count less and less, the more so in long documents. Documents are
searched in blocks. For each term a block has the greatest score it gives, and for pairs of terms that a query holds, the
list of documents with both and the greatest score they give together, which is mostly less than both maxima. A query adds
up the bounds of its pairs: a document that has only terms whose bounds stay below the scores to beat is never looked at,
and others are dropped as soon as what is left can't lift them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import kept_table
from shopstream.llm.texts import Texts, as_texts, lists, map_texts, span_hashes, terms
from shopstream.session import job_folder

#: Characters of queries that are sought in one reading of the documents.
BLOCK = 200_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def term_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, A-Z as a-z, and where those of each text begin."""
    found = terms(texts)
    return span_hashes(texts, found.starts, found.ends), found.first


class Vocabulary:
    """The terms of a block of queries, numbered by their hashes."""

    def __init__(self, queries: list[str]):
        hashes, first = term_hashes(as_texts(pa.array(queries, pa.large_string())))
        self.hashes = np.unique(hashes)
        #: The different terms of each query.
        self.of = [np.unique(np.searchsorted(self.hashes, hashes[a:b])) for a, b in zip(first, first[1:])]
        self.shift = np.uint64(64 - max(16, len(self.hashes).bit_length() + 4))
        self.may = np.zeros(1 << (64 - int(self.shift)), bool)
        self.may[(self.hashes * _MIX) >> self.shift] = True

    def __call__(self, part: pa.Array) -> list[pa.Array]:
        """For each text, the number of its terms, and the vocabulary's terms in it with how often they occur."""
        hashes, first = term_hashes(as_texts(part))
        at = np.flatnonzero(self.may.take(((hashes * _MIX) >> self.shift).view(np.int64)))
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
            at, place = at[self.hashes[place] == hashes[at]], place[self.hashes[place] == hashes[at]]
        else:
            at, place = np.zeros((2, 0), np.int64)
        of = np.searchsorted(first, at, "right") - 1
        keys, times = np.unique(of << 32 | place, return_counts=True)
        edges = np.searchsorted(keys, np.arange(len(part) + 1) << 32)
        return [pa.array(np.diff(first), pa.int64()), lists((keys & 0xFFFFFFFF).astype(np.int32), edges), lists(times.astype(np.int64), edges)]


class Segment:
    """An index of a block of documents: for each term its documents and scores, for each pair their joint maximum."""

    def __init__(self, of: np.ndarray, term: np.ndarray, score: np.ndarray, documents: int, size: int, pairs: np.ndarray):
        order = np.argsort(term, kind="stable")
        self.of, self.score, self.documents = of[order], score[order], documents
        self.first = np.searchsorted(term[order], np.arange(size + 1))
        self.most = np.zeros(size, np.int64)
        some = np.flatnonzero(np.diff(self.first))
        if len(some):
            self.most[some] = np.maximum.reduceat(self.score, self.first[some])
        self.joint = np.zeros(len(pairs), np.int64)
        scores = np.zeros(documents, np.int64)
        for i, (a, b) in enumerate(pairs):
            (docs_a, scores_a), (docs_b, scores_b) = self.postings(a), self.postings(b)
            if len(docs_a) and len(docs_b):
                scores[docs_a] = scores_a
                both = scores[docs_b]
                self.joint[i] = (both + scores_b)[both > 0].max(initial=0)
                scores[docs_a] = 0
        # A document with only one term of a pair has that term's score at most.
        self.bounds = np.maximum(self.joint, self.most[pairs].max(1, initial=0)) if len(pairs) else self.joint

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        mine = slice(self.first[term], self.first[term + 1])
        return self.of[mine], self.score[mine]

    def search(self, pairs: np.ndarray, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(document, score) of those with a score of at least `least`, for the numbers of a query's pairs and their terms."""
        order = np.argsort(-self.bounds[pairs], kind="stable")
        bounds, terms = self.bounds[pairs][order], terms[order]
        #: What the pairs from each one on can still give.
        rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)
        scores = np.zeros(self.documents, np.int64)
        needed = int(np.count_nonzero(rest[:-1] >= least))
        for pair in terms[:needed]:
            for term in set(pair.tolist()):
                docs, more = self.postings(term)
                scores[docs] += more
        found = np.flatnonzero((scores > 0) & (scores + rest[needed] >= least))
        for i in range(needed, len(terms)):
            if not len(found) or not rest[i]:
                break
            for term in set(terms[i].tolist()):
                docs, more = self.postings(term)
                if len(docs):
                    place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                    scores[found] += np.where(docs[place] == found, more[place], 0)
            found = found[scores[found] + rest[i + 1] >= least]
        return found, scores[found]


class _Search:
    """Searches each partition of the documents' terms for all queries of a block."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray, documents: int, length: int, count: int):
        self.weights, self.documents, self.length, self.count = weights, documents, length, count
        # Terms are paired in order of their weights: what often occurs together, and what rarely does.
        paired = [self._pairs(of) for of in vocabulary.of]
        every = np.concatenate([*paired, np.zeros((0, 2), np.int64)])
        self.pairs, numbers = np.unique(every, axis=0, return_inverse=True)
        edges = np.cumsum([0, *map(len, paired)])
        self.queries = [(numbers.reshape(-1)[a:b], pairs) for a, b, pairs in zip(edges, edges[1:], paired)]

    def _pairs(self, terms: np.ndarray) -> np.ndarray:
        terms = terms[self.weights[terms] > 0]
        terms = terms[np.argsort(-self.weights[terms], kind="stable")]
        terms = np.append(terms, terms[-1:]) if len(terms) % 2 else terms
        return np.sort(terms.reshape(-1, 2), axis=1).astype(np.int64)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.queries]
        for batch in batches:
            ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            of, term, times = np.repeat(np.arange(len(ids)), sizes), batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            longer = 10 + 90 * n * self.documents // max(self.length, 1)
            score = self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * longer[of]))
            segment = Segment(of, term, score, len(ids), len(self.weights), self.pairs)
            for i, (pairs, terms) in enumerate(self.queries):
                scores, found = best[i]
                least = max(int(scores[-1]), 1) if len(scores) == self.count else 1
                at, more = segment.search(pairs, terms, least)
                if len(at):
                    scores, found = np.append(scores, more), np.append(found, ids[at])
                    order = np.lexsort((found, -scores))[:self.count]
                    best[i] = scores[order], found[order]
        sizes = [len(s) for s, _ in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), sizes), pa.int32()), pa.array(np.concatenate([f for _, f in best])),
                                              pa.array(np.concatenate([s for s, _ in best]))], ["query", "id", "score"])


def _search_block(docs: DataFrame, block: list[tuple[int, str]], count: int) -> DataFrame:
    """(item_id, query, id, score): the best documents of docs (id, text), up to `count` for each query and partition."""
    vocabulary = Vocabulary([text for _, text in block])
    size = len(vocabulary.hashes)
    counted = kept_table(map_texts(docs, vocabulary, "n bigint, terms array<int>, times array<bigint>", keep=["id"]).where("n > 0"), "term-counts")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), pa.array(total)], ["term", "documents"])

    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = counted.select("terms").mapInArrow(frequencies, "term int, documents bigint").groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    frequency = np.zeros(size, np.int64)
    frequency[found["term"].to_numpy()] = found["documents"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    search = _Search(vocabulary, weights, documents, length, count)
    best = counted.select("id", "n", "terms", "times").mapInArrow(search, "query int, id bigint, score bigint")
    ids = F.broadcast(docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "query int, item_id bigint"))
    return best.join(ids, "query").select("item_id", F.xxhash64("query", F.lit(block[0][1])).alias("query"), "id", "score")


def _blocks(rows: Iterator[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    """Queries in lists of about BLOCK characters."""
    block, size = [], 0
    for item, text in rows:
        if size + len(text) > BLOCK and block:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def best_documents(docs: DataFrame, queries: DataFrame, count: int = 10, text: str = "text", key: str = "doc_id",
                   query_text: str = "text", query_key: str = "item_id") -> DataFrame:
    """(item_id, rank, doc_id, score): the `count` documents that match each query best, as many as there are if fewer.

    Terms are runs of letters and digits, A-Z as a-z, each of which counts once in a query. A term weighs
    1000 * ln((2N + 2) / (2f + 1)), rounded down, if f of N documents hold it. In a document of n terms that has it t
    times, it scores weight * (10^9 t / (1000 t + 8m)) with m = 10 + 90 n / (mean n), all in whole numbers. Documents with
    equal scores go by their ids; those that score nothing are left out. Null and empty documents have no terms and don't
    count; rows without a doc_id take no part, and repeated rows are ranked each. Equal rows of queries are one query; a
    null query finds nothing.

    Queries reach the driver in blocks of BLOCK characters, and each block costs one reading of docs.
    """
    spark = docs.sparkSession
    docs = docs.where(docs[f"`{key}`"].isNotNull()).select(docs[f"`{key}`"].cast("bigint").alias("id"), docs[f"`{text}`"].cast("string").alias("text"))
    rows = queries.select(queries[f"`{query_key}`"].cast("bigint"), F.coalesce(queries[f"`{query_text}`"].cast("string"), F.lit(""))).distinct()
    blocks = _blocks(rows.toLocalIterator())
    block, following = next(blocks, []), next(blocks, None)
    if following is None:
        found = _search_block(docs, block or [(None, "")], count)
    else:
        folder = job_folder(spark, "best-documents", create_if_unset=spark.sparkContext.master.split("[")[0] == "local")
        for block in chain([block, following], blocks):
            _search_block(docs, block, count).write.mode("append").parquet(folder)
        found = spark.read.parquet(folder)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("item_id", "rank", F.col("id").alias("doc_id"), "score")
