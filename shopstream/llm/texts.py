"""Texts of an Arrow batch as numpy arrays: words, their hashes and shingles, without an object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text handled at once; one longer text is handled alone.
CHUNK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Masks that keep the first n of eight bytes.
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Longer byte ranges are hashed one by one.
_SHORT = 64


class Texts(NamedTuple):
    """UTF-8 bytes of texts laid end to end; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of words; the words of text i are first[i]:first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a text column of about `size` bytes each, with the row each starts at; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    at = 0
    while at < len(column):
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield at, column.slice(at, upto - at)
        at = upto


def as_texts(column: pa.Array) -> Texts:
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return Texts(data, offsets - offsets[0])


def map_texts(docs: DataFrame, function: Callable[[pa.Array], Sequence[pa.Array]], fields: str,
              text: str = "text", keep: Sequence[str] | None = None, size: int = CHUNK_BYTES) -> DataFrame:
    """Columns `keep` of docs (all by default) with the columns `fields` that `function` makes of a slice of texts.

    A column of docs that has the name of a new one gives way to it. Null texts reach the function as empty ones.
    """
    new = T._parse_datatype_string(fields)
    names = {f.name.lower() for f in new.fields}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    out = T.StructType([docs.schema[c] for c in keep] + new.fields)
    inner = [f"c{i}" for i in range(len(keep))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in chunks(batch.column(len(keep)), size):
                own = [batch.column(i).slice(at, len(part)) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*own, *function(part)], names=out.names)

    columns = [docs[f"`{c}`"].alias(i) for c, i in zip(keep, inner)]
    return docs.select(*columns, docs[f"`{text}`"].cast("string").alias("text")).mapInArrow(run, out)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scrambled one to one, so that any of their bits can be used alone."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def white(data: np.ndarray) -> np.ndarray:
    """Where bytes are white space: space, and tab to carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def folded(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z."""
    return data + (data - np.uint8(0x41) < 26).view(np.uint8) * np.uint8(0x20)


def words(texts: Texts) -> Words:
    """Runs of characters that are not white space."""
    return runs(texts, ~white(texts.data))


def terms(texts: Texts) -> Words:
    """Runs of ASCII letters and digits and of any characters beyond ASCII."""
    lower = folded(texts.data)
    return runs(texts, (lower - np.uint8(0x61) < 26) | (lower - np.uint8(0x30) < 10) | (lower >= 0x80))


def runs(texts: Texts, members: np.ndarray) -> Words:
    """Longest runs of the bytes that `members` marks, within each text."""
    data, offsets = texts
    inside = np.append(members, False)
    before = np.empty(len(data) + 1, bool)
    before[0], before[1:] = False, inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def span_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte range; `fold` counts A-Z as a-z."""
    data = np.zeros(len(texts.data) + 8, np.uint8)
    data[:-8] = folded(texts.data) if fold else texts.data
    eights = np.ndarray(len(texts.data) + 1, "<u8", data, strides=(1,))
    size = ends - starts
    total = size.astype(np.uint64) * _STEP
    total ^= eights[starts] & _MASKS[np.minimum(size, 8)]
    total *= _BASE
    at = np.flatnonzero((size > 8) & (size <= _SHORT))
    for done in range(8, _SHORT, 8):
        if not len(at):
            break
        left = size[at] - done
        block = eights[starts[at] + done] & _MASKS[np.minimum(left, 8)]
        total[at] = (total[at] ^ (total[at] >> np.uint64(29)) ^ block) * _BASE
        at = at[left > 8]
    for i in np.flatnonzero(size > _SHORT):
        total[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]])
    return mixed(total)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `size` items within each text, and the item each run starts at.

    A text of fewer items, but one at least, has one run of all of them.
    """
    n = len(hashes)
    padded = np.zeros(n + size, np.uint64)
    padded[:n] = hashes
    total = hashes * _BASE
    for j in range(1, size):
        total = (total + padded[j:n + j]) * _BASE
    whole = np.ones(n + size, bool)
    for j in range(1, size):
        whole[np.maximum(first[1:] - j, 0)] = False
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        a, b = first[i], first[i + 1]
        whole[a:b] = False
        whole[a] = True
        part = 0
        for x in hashes[a:b].tolist():
            part = (part + x) * int(_BASE) % 2**64
        total[a] = part
    at = np.flatnonzero(whole[:n])
    return mixed(total[at]), at


def owners(first: np.ndarray) -> np.ndarray:
    """The text each item belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))
