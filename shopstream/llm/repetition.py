"""Quality rules on how much of a text repeats itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstream.llm.texts import Texts, as_texts, map_texts, mixed, owners, span_hashes, windows, words

#: Largest share of a text's characters that may lie in repetitions of n-grams of so many words.
MAX_REPEATED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's characters that may lie in lines that repeat earlier ones.
MAX_REPEATED_LINES = 0.2
#: Largest share of symbols among a text's characters.
MAX_SYMBOLS = 0.1
MIN_WORDS = 50
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)

FIELDS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "repeated_share double, repeated_line_share double, base_failed boolean, kept boolean")


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them have occurred before."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    again, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    several[order[:-1][same]] = True
    return several | again, again


def covered(n: int, starts: np.ndarray, size: int) -> np.ndarray:
    """The items that lie in the runs of `size` items from `starts`."""
    edges = np.bincount(starts, minlength=n + size + 1) - np.bincount(starts + size, minlength=n + size + 1)
    return np.cumsum(edges)[:n] > 0


def _distinct(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
    return mixed(hashes + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def repetition_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Per text: the counts of FIELDS, and `repeated_<n>`: characters in words of n-grams seen before in the text."""
    data, offsets = texts
    n = len(offsets) - 1
    found = words(texts)
    of_word = owners(found.first)
    total = lambda of, values: np.bincount(of, values, n)
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    symbols = np.append(0, np.cumsum(np.isin(data, SYMBOLS)))
    chars = points[found.ends] - points[found.starts]
    out = {"n_words": np.diff(found.first), "word_chars": total(of_word, chars), "chars": np.diff(points[offsets]),
           "n_symbols": np.diff(symbols[offsets])}

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    of_line = np.repeat(np.arange(n), np.diff(np.searchsorted(breaks, offsets)) + 1)
    worded = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends, of_line = starts[worded], ends[worded], of_line[worded]
    _, again = repeats(_distinct(span_hashes(texts, starts, ends, fold=False), of_line))
    out["n_dup_lines"] = total(of_line, again)
    out["repeated_lines"] = total(of_line, again * (points[ends] - points[starts]))

    hashes = span_hashes(texts, found.starts, found.ends, fold=False)
    left = np.repeat(found.first[1:], np.diff(found.first)) - np.arange(len(hashes))
    grams, at = windows(hashes, found.first, 3)
    grams, at = grams[left[at] >= 3], at[left[at] >= 3]
    several, _ = repeats(_distinct(grams, of_word[at]))
    at = at[several]
    out["n_repeat_words"] = total(of_word, covered(len(hashes), at, 3))
    # An n-gram can only repeat where the shorter one at its start does.
    open_at = np.zeros(len(hashes), bool)
    open_at[at] = True
    for size in MAX_REPEATED:
        grams, at = windows(hashes, found.first, size) if open_at.any() else (hashes[:0], np.zeros(0, int))
        mine = open_at[at] & (left[at] >= size)
        grams, at = grams[mine], at[mine]
        several, again = repeats(_distinct(grams, of_word[at]))
        out[f"repeated_{size}"] = total(of_word, covered(len(hashes), at[again], size) * chars)
        open_at[:] = False
        open_at[at[several]] = True
    return out


def apply_repetition_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with the columns FIELDS; columns of the same names give way.

    n_repeat_words counts words in three-word windows found twice or more, the first included. base_failed marks
    texts of fewer than MIN_WORDS words, null and empty ones too, and those with more than half of their words in
    such windows. kept is false for these and where the characters in n-grams or lines seen before in the text, or
    its symbols, exceed their limits. repeated_share is the largest such share over the n-gram lengths, as a
    multiple of its limit.
    """
    def judge(part: pa.Array) -> list[pa.Array]:
        c = repetition_counts(as_texts(part))
        letters = np.maximum(c["word_chars"], 1)
        repeated = np.max([c[f"repeated_{size}"] / letters / most for size, most in MAX_REPEATED.items()], axis=0)
        lines = c["repeated_lines"] / np.maximum(c["chars"], 1)
        failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
        kept = ~failed & (repeated <= 1) & (lines <= MAX_REPEATED_LINES) & (c["n_symbols"] <= MAX_SYMBOLS * letters)
        counts = [pa.array(c[k].astype(np.int64)) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        return [*counts, pa.array(repeated), pa.array(lines), pa.array(failed), pa.array(kept)]

    return map_texts(docs, judge, FIELDS, text)
