"""Groups of near-duplicate documents, by weighted Jaccard similarity of their word shingles.

Shingles weigh (1 + ln occurrences) * inverse document frequency. Improved consistent weighted sampling
draws HASHES samples of each text, such that two texts agree on a sample with a probability equal to their
weighted similarity. BANDS bands of ROWS samples put similar texts into common buckets; at a similarity of
0.8 a pair shares no bucket once in 20,000 times. Texts are compared, on the whole of them, with the most central
text of each bucket and with the least altered text that has a rare shingle of theirs. That joins nearly all groups
with few comparisons. Links between the groups left are then found exactly: two similar texts always have one of
their rarest shingles in common, so all such pairs of different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.components import components
from shopstream.llm.storage import stored
from shopstream.llm.texts import Texts, as_texts, chunks, lists, map_texts, mixed, owners, span_hashes, windows, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 14, 3
HASHES = BANDS * ROWS
#: Document frequencies are counted in this many cells of shingle hashes.
CELL_BITS = 18
#: Shingles of a smaller share of the documents all weigh the same, so rare ones need no table.
FREQUENT = 0.05
#: Pairs whose samples agree on a share this much below the threshold are compared by their texts.
MARGIN = 0.22
#: Texts with a common shingle that one task compares with all others that have it.
SLICE = 10_000

_random = np.random.default_rng(20)
#: For each sample, two multipliers and two masks that turn a shingle's id into its random numbers.
_TURNS = _random.integers(1, 2**32, (HASHES, 4), np.uint32) | np.uint32(1)
_EVEN = np.linspace(0, 20, 200_001)


def _gamma(steps: int) -> np.ndarray:
    """Values of a gamma distribution of shape 2 at even steps of its probability."""
    return np.interp((np.arange(steps) + 0.5) / steps, 1 - np.exp(-_EVEN) * (1 + _EVEN), _EVEN)


_SCALE = _gamma(2**12).astype(np.float32)
_LOG_RANK = np.log(_gamma(2**16)).astype(np.float32)
_ID_BITS = np.uint64(48)


class Shingles:
    """Distinct shingles of texts, ordered by text and id, with their weights."""

    def __init__(self, texts: Texts, size: int, frequent: dict[int, float], usual: float):
        found = words(texts)
        hashes, at = windows(span_hashes(texts, found.starts, found.ends), found.first, size)
        of = np.searchsorted(found.first, at, "right").astype(np.uint64) - np.uint64(1)
        packed = np.sort((of << _ID_BITS) | (hashes >> np.uint64(16)))
        new = np.flatnonzero(np.append(True, packed[1:] != packed[:-1])[:len(packed)])
        self.keys = packed[new]
        self.ids = self.keys & np.uint64(2**48 - 1)
        times = np.diff(np.append(new, len(packed))).astype(np.float32)
        self.weights = (1 + np.log(times)) * np.float32(usual)
        self.first = np.searchsorted(self.keys, np.arange(len(texts.offsets), dtype=np.uint64) << _ID_BITS)
        if frequent:
            cells, idf = (np.array(x) for x in zip(*sorted(frequent.items())))
            mine = cells_of(self.ids)
            place = np.minimum(np.searchsorted(cells, mine), len(cells) - 1)
            self.weights *= np.where(cells[place] == mine, idf[place] / usual, 1).astype(np.float32)


def cells_of(ids: np.ndarray) -> np.ndarray:
    return (ids >> np.uint64(48 - CELL_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, text: str = "text", size: int = SHINGLE_WORDS) -> np.ndarray:
    """For each cell, how many shingles of documents fall into it; last, the number of documents that have any.

    The counts cover all documents. What reaches the driver has one row for each cell at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**CELL_BITS + 1, np.int64)
        for batch in batches:
            for _, part in chunks(batch.column(0)):
                shingles = Shingles(as_texts(part), size, {}, 1.0)
                total[:-1] += np.bincount(cells_of(shingles.ids), minlength=2**CELL_BITS)
                total[-1] += np.count_nonzero(np.diff(shingles.first))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total[cells])], ["cell", "n"])

    found = (docs.select(docs[f"`{text}`"].cast("string")).mapInArrow(count, "cell int, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(2**CELL_BITS + 1, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def shingle_weights(counts: np.ndarray) -> dict[int, float]:
    """Inverse document frequencies of the cells found in more than FREQUENT of all documents; -1: any other's."""
    often = np.flatnonzero(counts[:-1] > FREQUENT * counts[-1])
    weights = dict(zip(often.tolist(), np.log1p(counts[-1] / counts[often]).tolist()))
    return weights | {-1: float(np.log1p(1 / FREQUENT))}


def samples(shingles: Shingles) -> np.ndarray:
    """HASHES consistent weighted samples (columns) of each text that has shingles (rows)."""
    counts = np.diff(shingles.first)
    counts = counts[counts > 0]
    first = np.cumsum(counts) - counts
    out = np.empty((len(first), HASHES), np.int32)
    log_weight = np.log(shingles.weights)
    low, high = shingles.ids.astype(np.uint32), (shingles.ids >> np.uint64(16)).astype(np.uint32)
    for i, (a, b, c, d) in enumerate(_TURNS if len(first) else ()):
        one, two = (low ^ c) * a, (high ^ d) * b
        scale = _SCALE.take(one >> np.uint32(20))
        shift = (one & np.uint32(0xFFFFF)).astype(np.float32)
        shift *= np.float32(2**-20)
        level = log_weight / scale
        level += shift
        np.floor(level, out=level)
        rank = level - shift
        rank += np.float32(1)
        rank *= scale
        np.subtract(_LOG_RANK.take(two >> np.uint32(16)), rank, out=rank)
        least = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, first), counts))
        least = least[np.searchsorted(least, first)]
        drawn = shingles.ids[least] + (level[least].astype(np.int64).view(np.uint64) << _ID_BITS)
        out[:, i] = mixed(drawn).astype(np.uint32).view(np.int32)
    return out


def signatures(docs: DataFrame, weights: dict[int, float], text: str = "text", key: str = "doc_id",
               size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_id, samples): a hash of the whole text, and its HASHES samples; none without words."""
    frequent, usual = {c: w for c, w in weights.items() if c >= 0}, weights[-1]

    def sign(part: pa.Array) -> list[pa.Array]:
        shingles = Shingles(as_texts(part), size, frequent, usual)
        counts = np.where(np.diff(shingles.first) > 0, HASHES, 0)
        return [lists(samples(shingles).reshape(-1), np.append(0, np.cumsum(counts)))]

    named = docs.select(docs[f"`{key}`"].alias("doc_id"), F.xxhash64(docs[f"`{text}`"].cast("string")).alias("text_id"),
                        docs[f"`{text}`"].alias("text"))
    return map_texts(named, sign, "samples array<int>", keep=["doc_id", "text_id"])


def bands(samples: str) -> Column:
    """A bucket for each band of ROWS samples."""
    return F.array(*(F.xxhash64(F.lit(i), *(F.get(samples, F.lit(j)) for j in range(i, i + ROWS)))
                     for i in range(0, HASHES, ROWS)))


def in_company(members: DataFrame) -> DataFrame:
    """The rows (text_id, bucket) whose bucket holds other texts too, with the number `n` of texts in it."""
    return members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket")


def central_leaders(shared: DataFrame) -> DataFrame:
    """(text_id, leaders): for each text, the most central text of each of its buckets.

    The original of many altered copies shares more buckets with them than they do with each other.
    """
    central = shared.groupBy("text_id").agg(F.sum("n").alias("company"))
    leaders = shared.join(central, "text_id").groupBy("bucket").agg(F.max(F.struct("company", "text_id"))["text_id"].alias("leader"))
    return shared.join(leaders, "bucket").where("text_id <> leader").groupBy("text_id").agg(F.collect_set("leader").alias("leaders"))


def agreement(one: str, two: str) -> Column:
    """Number of samples that two texts agree on."""
    return F.aggregate(F.zip_with(one, two, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)


def rare_shingles(docs: DataFrame, counts: np.ndarray, weights: dict[int, float], threshold: float, text: str = "text",
                  size: int = SHINGLE_WORDS) -> DataFrame:
    """(text_id, shingle, extent, reach): the rarest shingles of each text, one of which any similar text has among its own.

    If two texts have a shingle but no rarer one in common, what they share is at most what either has from there on.
    `reach` is the largest extent of another text that this is enough for. Extents are numbers of shingles or sums of
    their weights; the smaller extent and the larger reach are given, so that no link by either measure is lost.
    """
    frequent, usual = {c: w for c, w in weights.items() if c >= 0}, weights[-1]
    # Half floats keep the order of the counts, but for close ones, in a quarter of the space.
    commonness = np.log1p(counts[:-1]).astype(np.float16).view(np.uint16)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in chunks(batch.column(1)):
                shingles = Shingles(as_texts(part), size, frequent, usual)
                of, first = owners(shingles.first), shingles.first
                order = np.argsort((of << 16) | commonness[cells_of(shingles.ids)], kind="stable")
                measures = []
                for each in (np.ones(len(of)), shingles.weights[order] / usual):
                    sums = np.append(0, np.cumsum(each, dtype=np.float64))
                    extent = (sums[first[1:]] - sums[first[:-1]])[of]
                    measures.append((extent, (sums[first[1:]][of] - sums[:-1]) * (1 + 1 / threshold) - extent + 1e-3))
                (extent, reach), (weight, weight_reach) = measures
                kept = np.flatnonzero((reach >= threshold * extent) | (weight_reach >= threshold * weight))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(part)).take(pa.array(of[kept])), pa.array(shingles.ids[order[kept]].astype(np.int64)),
                    pa.array(np.minimum(extent, weight)[kept].astype(np.float32)),
                    pa.array(np.maximum(reach, weight_reach)[kept].astype(np.float32))], ["text_id", "shingle", "extent", "reach"])

    whole = docs[f"`{text}`"].cast("string")
    return docs.select(F.xxhash64(whole), whole).mapInArrow(rarest, "text_id long, shingle long, extent float, reach float")


def in_several(rare: DataFrame) -> DataFrame:
    """The rows (text_id, shingle, extent, reach) whose shingle several texts have, once for each text.

    Texts whose extents and reaches rule out a link with any of these texts are left out.
    """
    holders = Window.partitionBy("shingle")
    ends = rare.select("*", F.min("text_id").over(holders).alias("low"), F.max("text_id").over(holders).alias("high"),
                       F.min("extent").over(holders).alias("least"), F.max("reach").over(holders).alias("farthest"))
    return (ends.where("low <> high and reach >= least and extent <= farthest")
            .select("shingle", "text_id", "extent", "reach").distinct())


def least_altered(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of a text and, for each of its rare shingles, the text that has fewest rarer ones, if they may be similar."""
    leaders = members.groupBy("shingle").agg(F.max(F.struct(F.col("reach") / F.col("extent"), "text_id", "extent", "reach")).alias("leader"))
    return (members.join(leaders, "shingle").where("text_id <> leader.text_id and extent <= leader.reach and leader.extent <= reach")
            .select(F.least("text_id", "leader.text_id").alias("a"), F.greatest("text_id", "leader.text_id").alias("b")).distinct())


def left_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts in different groups (node, component) that may be similar by their rare shingles.

    Every link between groups is among them. The texts of a very common shingle are cut into slices that are compared
    with all of them side by side.
    """
    holders = Window.partitionBy("shingle")
    grouped = members.join(groups.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn("component", F.coalesce("component", "text_id"))
    ends = grouped.select("*", F.min("component").over(holders).alias("low"), F.max("component").over(holders).alias("high"),
                          F.min("extent").over(holders).alias("least"), F.ceil(F.count("*").over(holders) / SLICE).cast("int").alias("slices"))
    near = stored(ends.where("low <> high and reach >= least").drop("low", "high", "least"))
    one = near.select("shingle", F.pmod(F.xxhash64("text_id"), "slices").cast("int").alias("slice"), F.col("text_id").alias("a"),
                      F.col("component").alias("of_a"), F.col("extent").alias("extent_a"), F.col("reach").alias("reach_a"))
    two = near.select("shingle", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("text_id").alias("b"),
                      F.col("component").alias("of_b"), F.col("extent").alias("extent_b"), F.col("reach").alias("reach_b"))
    return (one.join(two, ["shingle", "slice"]).where("a < b and of_a <> of_b and extent_a <= reach_b and extent_b <= reach_a")
            .select("a", "b").distinct())


def promising(led: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of texts and their leaders (text_id, leaders) that agree on a share of at least `least` of their samples."""
    pairs = led.select(F.col("text_id").alias("a"), F.explode("leaders").alias("b"))
    for end in "ab":
        pairs = pairs.join(nodes.select(F.col("text_id").alias(end), F.col("samples").alias(f"samples_{end}")), end)
    return (pairs.where(agreement("samples_a", "samples_b") >= least * HASHES)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def similarities(pairs: DataFrame, weights: dict[int, float], size: int = SHINGLE_WORDS) -> DataFrame:
    """(a, b, similarity) of pairs (a, b, text_a, text_b).

    The similarity is the larger of the weighted and the plain Jaccard similarity of the shingles, so that
    weights never part texts that share most of their shingles.
    """
    frequent, usual = {c: w for c, w in weights.items() if c >= 0}, weights[-1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            other = batch.column(3).cast(pa.large_string())
            for at, part in chunks(batch.column(2)):
                one = Shingles(as_texts(part), size, frequent, usual)
                two = Shingles(as_texts(other.slice(at, len(part))), size, frequent, usual)
                place = np.minimum(np.searchsorted(one.keys, two.keys), max(len(one.keys) - 1, 0))
                common = np.flatnonzero(one.keys[place] == two.keys)
                pair = (two.keys[common] >> _ID_BITS).astype(np.int64)
                lesser = np.minimum(one.weights[place[common]], two.weights[common])
                scores = []
                for shared, mine, theirs in ((lesser, one.weights, two.weights), (np.ones(len(common)), np.ones(len(one.keys)), np.ones(len(two.keys)))):
                    both = np.bincount(pair, shared, len(part))
                    total = np.bincount(owners(one.first), mine, len(part)) + np.bincount(owners(two.first), theirs, len(part))
                    scores.append(both / np.maximum(total - both, 1e-9))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), batch.column(1).slice(at, len(part)),
                                                  pa.array(np.maximum(*scores))], ["a", "b", "similarity"])

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint, similarity double")


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = SIMILARITY,
                           size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_id, class_id, is_first) for every row of docs; class_id is the smallest doc_id of its near duplicates.

    Documents are in one class if links of at least `threshold` join them. Copies count as one text: any
    number of them costs one comparison. A document without words, null texts too, is a class of its own;
    text_id is a hash of the text. is_first marks one doc_id and text of each class, on all rows that repeat both.
    A class whose doc_ids are all null has a null class_id.
    """
    counts = shingle_counts(docs, text, size)
    weights = shingle_weights(counts)
    signed = stored(signatures(docs, weights, text, key, size))
    nodes = stored(signed.where(F.size("samples") > 0).groupBy("text_id")
                   .agg(F.min("doc_id").alias("doc_id"), F.first("samples").alias("samples")))
    shared = stored(in_company(nodes.select("text_id", F.explode(bands("samples")).alias("bucket"))))
    members = stored(in_several(rare_shingles(docs, counts, weights, threshold, text, size)))
    central = promising(central_leaders(shared), nodes, threshold - MARGIN)
    led = stored(central.union(least_altered(members)).distinct())

    # One copy of each text that may have a link, dealt out once for both comparisons. By copy, as all copies of a text would meet in one task.
    copies = nodes.select("text_id", F.xxhash64("text_id", "doc_id").alias("copy"))
    whole = docs[f"`{text}`"].cast("string")
    texts = (docs.select(F.xxhash64(F.xxhash64(whole), docs[f"`{key}`"]).alias("copy"), whole.alias("text"))
             .join(copies.join(members, "text_id", "left_semi"), "copy", "left_semi").dropDuplicates(["copy"]).persist(StorageLevel.DISK_ONLY))

    def verified(pairs: DataFrame) -> DataFrame:
        for end in "ab":
            pairs = pairs.join(copies.select(F.col("text_id").alias(end), F.col("copy").alias(f"copy_{end}")), end)
        for end in "ab":
            pairs = pairs.join(texts.select(F.col("copy").alias(f"copy_{end}"), F.col("text").alias(f"text_{end}")), f"copy_{end}")
        return stored(similarities(pairs, weights, size).where(F.col("similarity") >= threshold))

    try:
        links = verified(led)
        missed = verified(left_apart(members, components(links)).join(led, ["a", "b"], "left_anti"))
    finally:
        texts.unpersist()
    groups = components(links.union(missed))

    classes = (nodes.join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
               .select("text_id", "doc_id", F.coalesce("component", "text_id").alias("component")))
    heads = classes.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_id")).alias("head"))
    classes = classes.join(heads, "component").select("text_id", "head")
    joined = signed.select("doc_id", "text_id", (F.size("samples") == 0).alias("alone")).join(classes, "text_id", "left")
    alone = F.col("alone")
    head = F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_id") == F.col("head.text_id"))
    return joined.select("doc_id", "text_id", F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
                         (alone | head).alias("is_first"))
