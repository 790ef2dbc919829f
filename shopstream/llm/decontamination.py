"""Benchmark passages in documents, found by shared q-grams and confirmed by alignment.

A copy of a passage of m characters with at most k edits shares m - q + 1 - k * q of its q-grams, and their
diagonals (position in the document less position in the passage) lie within k of each other. Shared q-grams are
counted in overlapping bands of diagonals; only regions that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.texts import Texts, as_texts, folded, map_texts
from shopstream.session import job_folder

Q = 8
#: Edits allowed per character of a passage.
EDITS = 0.08
#: Characters of passages that are sought in one reading of the documents.
BLOCK = 200_000
#: Punctuation and blanks beyond ASCII: first byte, second bytes and number of bytes in UTF-8.
_MARKS = (
    (0xC2, np.setdiff1d(np.arange(0x80, 0xC0), [0xAA, 0xB2, 0xB3, 0xB5, 0xB9, 0xBA]).astype(np.uint8), 2),  # U+0080 to U+00BF but letters and digits
    (0xE2, np.array([0x80, 0x81], np.uint8), 3),  # U+2000 to U+207F
    (0xE3, np.array([0x80], np.uint8), 3),  # U+3000 to U+303F
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Letters(NamedTuple):
    """Texts reduced to letters and digits, with one space for what lies between; `kept` marks the bytes that count."""

    data: np.ndarray
    offsets: np.ndarray
    kept: np.ndarray


def letters(texts: Texts) -> Letters:
    data = folded(texts.data)
    plain = (data - np.uint8(0x61) < 26) | (data - np.uint8(0x30) < 10) | (data >= 0x80)
    for lead, following, size in _MARKS:
        at = np.flatnonzero(data[:max(len(data) - size + 1, 0)] == lead)
        at = at[np.isin(data[at + 1], following)]
        for i in range(size):
            plain[at + i] = False
    kept = plain.copy()
    kept[1:] |= plain[:-1]
    data[~plain] = 0x20
    sizes = [np.count_nonzero(kept[a:b]) for a, b in zip(texts.offsets, texts.offsets[1:])]
    return Letters(data[kept], np.append(0, np.cumsum(sizes, dtype=np.int64)), kept)


def grams(data: np.ndarray) -> np.ndarray:
    """The Q bytes from each position as one number."""
    return np.ndarray(max(len(data) - Q + 1, 0), "<u8", np.ascontiguousarray(data), strides=(1,))


class Passages:
    """An index of the q-grams of passages."""

    def __init__(self, ids: list[int], texts: list[str]):
        reduced = letters(as_texts(pa.array(texts, pa.large_string())))
        parts = [reduced.data[a:b] for a, b in zip(reduced.offsets, reduced.offsets[1:])]
        parts = [p[:-1] if len(p) and p[-1] == 0x20 else p for p in parts]
        long = [i for i, p in enumerate(parts) if len(p) >= Q]
        self.ids, self.parts = np.array(ids, np.int64)[long], [parts[i] for i in long]
        size = np.array([len(p) for p in self.parts], np.int64)
        self.edits = np.minimum((size * EDITS).astype(np.int64), (size - Q) // Q)
        self.shared = size - Q + 1 - self.edits * Q
        values = np.concatenate([grams(p) for p in self.parts]) if long else np.zeros(0, np.uint64)
        order = np.argsort(values, kind="stable")
        self.item = np.repeat(np.arange(len(size)), size - Q + 1)[order]
        self.at = np.concatenate([np.arange(n - Q + 1) for n in size])[order] if long else order
        self.values, self.first = np.unique(values[order], return_index=True)
        self.first = np.append(self.first, len(values))
        self.shift = np.uint64(64 - max(16, int(len(values)).bit_length() + 5))
        self.table = np.zeros(1 << (64 - int(self.shift)), bool)
        self.table[(self.values * _MIX) >> self.shift] = True
        # Some stretch of `span` positions in any true region holds this many shared q-grams.
        self.span = int((size + self.edits).min()) if long else 1
        self.dense = int(np.ceil(self.shared / np.ceil((size + self.edits) / self.span)).min()) if long else 1

    def _crowded(self, item: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Which q-grams may share two neighbouring bands with enough others; different bands may be counted together."""
        cell = (item * 40503 + band) & 0xFFFF
        counts = np.bincount(cell, minlength=2**16)
        both = counts + np.roll(counts, -1)
        return np.maximum(both[cell], both[cell - 1]) >= self.shared[item]

    def regions(self, texts: Letters) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, least and greatest diagonal) of the bands that share enough q-grams."""
        values = grams(texts.data)
        if not len(values) or not len(self.ids):
            return
        known = self.table.take(((values * _MIX) >> self.shift).view(np.int64))
        sums = np.append(0, np.cumsum(known, dtype=np.int32))
        crowded = np.flatnonzero(sums[self.span:] - sums[:-self.span] >= self.dense) if len(sums) > self.span else np.arange(sums[-1] >= self.dense)
        if not len(crowded):
            return
        edges = np.bincount(crowded, minlength=len(sums) + self.span) - np.bincount(crowded + self.span, minlength=len(sums) + self.span)
        at = np.flatnonzero(known & (np.cumsum(edges)[:len(known)] > 0))
        found = np.minimum(np.searchsorted(self.values, values[at]), len(self.values) - 1)
        at, found = at[self.values[found] == values[at]], found[self.values[found] == values[at]]
        of = np.searchsorted(texts.offsets, at, "right") - 1
        inside = at + Q <= texts.offsets[of + 1]
        at, found, of = at[inside], found[inside], of[inside]
        times = self.first[found + 1] - self.first[found]
        entry = np.repeat(self.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, of = self.item[entry], np.repeat(of, times)
        diagonal = np.repeat(at, times) - self.at[entry] + BLOCK
        step = self.edits[item] + 1
        band = diagonal // step
        mine = self._crowded(item, band)
        of, item, diagonal, band = of[mine], item[mine], diagonal[mine], band[mine]
        if not len(of):
            return
        # Each diagonal lies in two bands of two steps, so that any k + 1 neighbouring ones share a band.
        whole = [np.concatenate([x, x]) for x in (of, item, diagonal)]
        key = np.stack([whole[0], whole[1], np.concatenate([band, band - 1])])
        order = np.lexsort(key)
        key, diagonal = key[:, order], whole[2][order]
        first = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(0)))
        counts = np.diff(np.append(first, key.shape[1]))
        low, high = np.minimum.reduceat(diagonal, first) - BLOCK, np.maximum.reduceat(diagonal, first) - BLOCK
        for i in np.flatnonzero(counts >= self.shared[key[1, first]]):
            yield int(key[0, first[i]]), int(key[1, first[i]]), int(low[i]), int(high[i])


def align(passage: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int] | None:
    """(edits, end) of the closest stretch of text, which may begin anywhere up to len(text) - len(passage) + most.

    Only the diagonals from -most to there are worked out; None if more than `most` edits are needed.
    """
    width = max(len(text) - len(passage), 0) + 2 * most + 1
    far = len(passage) + len(text)
    # `most` letters that match nothing stand before the text, so that a copy at its start may lack as many.
    padded = np.full(most + len(text) + width + len(passage), -1, np.int16)
    padded[most:most + len(text)] = text
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, letter in enumerate(passage):
        row = np.minimum(row + (padded[i:i + width] != letter), np.append(row[1:], far) + 1)
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > most:
            return None
    best = int(row.argmin())
    return int(row[best]), min(best + len(passage) - most, len(text))


def locate(passage: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the closest copy of a passage in a text with at most `most` edits."""
    start = text.tobytes().find(passage.tobytes())
    if start >= 0:
        return 0, start, start + len(passage)
    if not most or (found := align(passage, text, most)) is None:
        return None
    edits, end = found
    back = align(passage[::-1], text[:end][::-1][:len(passage) + most], most)
    return edits, end - (back[1] if back else len(passage)), end


def find_passages(docs: DataFrame, passages: DataFrame, text: str = "text", key: str = "doc_id", passage_text: str = "text",
                  passage_key: str = "item_id") -> DataFrame:
    """(doc_id, item_id, edits, start, end) for each document that holds a passage, and the closest copy's code points.

    Case, punctuation and white space don't count; edits do, up to EDITS per character. Passages of fewer than Q
    letters, null ones too, are never found, nor is anything in a null or empty text. Of equally close copies in a
    document the first is returned; repeated rows of docs each have their own. Passages reach the driver one block of
    BLOCK characters at a time, and each block costs one reading of docs, however many documents there are.
    """
    def search(block: list[tuple[int, str]]) -> DataFrame:
        found = map_texts(docs.select(docs[f"`{key}`"].alias("doc_id"), docs[f"`{text}`"].alias("text")), _Search(block),
                          "found array<struct<item_id:bigint,edits:int,start:int,end:int>>", keep=["doc_id"])
        return found.where(F.size("found") > 0).select("doc_id", F.inline("found"))

    rows = passages.select(passages[f"`{passage_key}`"].cast("bigint"), passages[f"`{passage_text}`"]).dropna().distinct()
    blocks = _blocks(rows.toLocalIterator())
    block, following = next(blocks, []), next(blocks, None)
    if following is None:
        return search(block)
    spark = docs.sparkSession
    folder = job_folder(spark, "passages", create_if_unset=spark.sparkContext.master.split("[")[0] == "local")
    for block in chain([block, following], blocks):
        search(block).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def _blocks(rows: Iterator[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    """Passages in lists of about BLOCK characters."""
    block, size = [], 0
    for item, text in rows:
        if size + len(text) > BLOCK and block:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


class _Search:
    """Finds a block of passages; the index is built once in each Python worker that uses it."""

    def __init__(self, block: list[tuple[int, str]]):
        self.block, self.index = block, None

    def __call__(self, part: pa.Array) -> list[pa.Array]:
        if self.index is None:
            self.index = Passages([i for i, _ in self.block], [t for _, t in self.block])
        texts = as_texts(part)
        reduced = letters(texts)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for of, item, low, high in self.index.regions(reduced):
            passage, most = self.index.parts[item], int(self.index.edits[item])
            start = max(low - most, int(reduced.offsets[of]))
            region = reduced.data[start:min(high + len(passage) + most, int(reduced.offsets[of + 1]))]
            if found := locate(passage, region, most):
                edits, a, b = found
                best[of, item] = min(best.get((of, item), (edits + 1, 0, 0)), (edits, start + a, start + b))
        rows = [[] for _ in range(len(part))]
        place = np.flatnonzero(reduced.kept) if best else None
        for (of, item), (edits, a, b) in sorted(best.items()):
            begin = texts.offsets[of]
            points = lambda end: int(np.count_nonzero((texts.data[begin:end] & 0xC0) != 0x80))
            rows[of].append({"item_id": int(self.index.ids[item]), "edits": edits, "start": points(place[a]), "end": points(place[b - 1] + 1)})
        kind = pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
        return [pa.array(rows, pa.list_(kind))]
