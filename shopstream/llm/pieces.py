"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

The model file compiles into a transducer from characters to pieces: the normaliser writes blanks as the piece
mark, each piece is a path with a weight, and characters without a piece pass as bytes. Composed with a text it
is a lattice whose shortest path, in the tropical semiring, is the encoding. For a unigram model the weights are
negated scores. For a BPE model a piece may only follow another if merging their characters leaves both, and
exactly one path is left.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopstream.llm.texts import as_texts, chunks, map_texts

MARK = "▁"
#: Words of more characters are encoded one by one.
SHORT = 48
#: Bytes of text encoded at once, and bytes of its different words whose shortest paths are sought together.
BATCH, SLICE = 1 << 21, 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of the fields of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, data[at:at + size]
            at += size


class Transducer:
    """A compiled model file."""

    def __init__(self, model: bytes):
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes = [0] * 256
        self.surface: list[bytes] = []
        trainer, normalizer = {}, {}
        for number, value in _fields(model):
            if number == 1:
                self._add(dict(_fields(value)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
        self.bpe = trainer.get(3, 1) == 2
        self.byte_fallback = bool(trainer.get(35, 0))
        self.prefix = bool(normalizer.get(3, 1))
        if trainer.get(3, 1) not in (1, 2) or normalizer.get(2) or normalizer.get(4, 1) or trainer.get(24):
            raise ValueError("only unigram and BPE models that keep the characters and blanks of a text are supported")
        self.longest = max(map(len, self.ids))
        #: No piece goes on into the next word, so each word has its own shortest path.
        self.by_word = not any(MARK in piece.lstrip(MARK) for piece in self.ids)
        self.lone = np.array([i < 128 and i != 0x20 and not any(chr(i) in p for p in self.ids) for i in range(256)]) if self.byte_fallback else np.zeros(256, bool)
        self.unknown_weight = 10 - min(self.scores.values())
        self.grown: dict[str, tuple[list, list]] = {}
        self.table: _Table | None = None

    def _add(self, piece: dict[int, int | bytes]) -> None:
        text, kind, at = piece[1].decode(), piece.get(3, 1), len(self.surface)
        surface = text.replace(MARK, " ").encode()
        if kind == 1:
            self.ids[text], self.scores[text] = at, struct.unpack("<f", piece.get(2, bytes(4)))[0]
        elif kind == 6:
            self.bytes[int(text[3:5], 16)] = at
            surface = bytes([int(text[3:5], 16)])
        elif kind in (2, 3):
            surface = " ⁇ ".encode() if kind == 2 else b""
            self.unknown = at if kind == 2 else getattr(self, "unknown", 0)
        else:
            raise ValueError("models with user-defined or unused pieces are not supported")
        self.surface.append(surface)

    def growth(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """What stands at the piece's left and right end while its characters merge, each with the score that ends it."""
        found = self.grown.get(piece)
        if found is None:
            parts, left, right = list(piece), [], []
            while len(parts) > 1:
                scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                best = max(scores)
                if best == -np.inf:
                    break
                at = scores.index(best)
                if at == 0:
                    left.append((parts[0], best))
                if at == len(parts) - 2:
                    right.append((parts[-1], best))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            found = ([*left, (piece, -np.inf)], [*right, (piece, -np.inf)]) if len(parts) == 1 else ([], [])
            self.grown[piece] = found
        return found

    def may_follow(self, one: str, two: str) -> bool:
        """Whether merging the characters of both pieces, best score first and from the left, ends with these two."""
        ends, begins = self.growth(one)[1], self.growth(two)[0]
        i = j = 0
        while i < len(ends) and j < len(begins):
            (end, until), (begin, before) = ends[i], begins[j]
            joint = self.scores.get(end + begin)
            if joint is not None and joint > until and joint >= before:
                return False
            if until >= before and i + 1 < len(ends):
                i += 1
            elif j + 1 < len(begins):
                j += 1
            else:
                return True
        return False

    def shortest_path(self, text: str) -> list[str]:
        """The pieces, or characters without a piece, on the lightest path; text is normalised."""
        weights, last = [0.0] + [np.inf] * len(text), [""] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                known = piece in self.ids
                if not known and end - start > 1:
                    continue
                total = weights[start] + (0 if self.bpe else -self.scores[piece] if known else self.unknown_weight)
                if total < weights[end]:
                    before = last[start]
                    if self.bpe and known and (before in self.ids and not self.may_follow(before, piece) or not self.growth(piece)[0]):
                        continue
                    weights[end], last[end] = total, piece
                    if self.bpe:
                        break
        path, at = [], len(text)
        while at:
            path.append(last[at])
            at -= len(last[at])
        return path[::-1]

    def encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts in a row, and how many each part has; a part is a word with the blanks before it.

        The shortest paths of all short parts are found together, one character further at a time.
        """
        whole = "".join(parts.to_pylist()).replace(" ", MARK)
        if len(parts) == 1 and len(whole) > SHORT:
            ids = np.array(self.ids_of(self.shortest_path(whole)), np.int32)
            return ids, np.array([len(ids)])
        letters = np.frombuffer(whole.encode("utf-32-le"), np.uint32).astype(np.uint64)
        data, offsets = as_texts(parts)
        first = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        sizes = np.diff(first)
        table = self.table = self.table or _Table(self)
        pieces = table.match(letters, np.repeat(first[1:], sizes))

        short = np.flatnonzero(sizes <= SHORT)
        short = short[np.argsort(-sizes[short], kind="stable")]
        starts, lengths = first[short], sizes[short]
        weights, last, step = np.full(len(letters) + 1, np.inf), np.full(len(letters) + 1, -1), np.zeros(len(letters) + 1, np.int64)
        for end in range(1, int(lengths.max(initial=0)) + 1):
            begin = starts[:np.searchsorted(-lengths, -end, "right")]
            best, chosen, size = np.full(len(begin), np.inf), np.full(len(begin), -1), np.ones(len(begin), np.int64)
            for n in range(min(end, self.longest), 0, -1):
                piece = pieces[n - 1].take(begin + end - n)
                new = np.flatnonzero(piece >= 0) if n > 1 else np.arange(len(begin))
                piece, at = piece[new], begin[new] + end - n
                total = np.where(piece >= 0, table.weights[piece], self.unknown_weight) + (weights[at - 1] if end > n else 0)
                better = total < best[new]
                if self.bpe and end > n:
                    before = last[at - 1]
                    checked = np.flatnonzero(better & (before >= 0) & (piece >= 0))
                    better[checked] = table.may_follow(before[checked], piece[checked])
                new, total, piece = new[better], total[better], piece[better]
                best[new], chosen[new], size[new] = total, piece, n
            # What ends with a character is kept at the character.
            weights[begin + end - 1], last[begin + end - 1], step[begin + end - 1] = best, chosen, size

        steps, of, at = [], short, starts + lengths
        while len(of):
            steps.append(np.stack([of, at - step[at - 1], last[at - 1]]))
            at = at - step[at - 1]
            more = at > first[of]
            of, at = of[more], at[more]
        of, at, piece = np.concatenate(steps, axis=1) if steps else np.zeros((3, 0), np.int64)
        order = np.argsort(at)
        of, at, found = of[order], at[order], [piece[order]]
        if self.byte_fallback:
            single = np.flatnonzero(found[0] < 0)
            single = single[letters[at[single]] < 128]
            found[0][single] = np.array(self.bytes)[letters[at[single]].astype(np.int64)]
        special = {}
        for i in np.flatnonzero(sizes > SHORT):
            special[int(i)] = self.ids_of(self.shortest_path(whole[first[i]:first[i + 1]]))
        for i in np.unique(of[found[0] < 0]):
            mine = slice(*np.searchsorted(at, [first[i], first[i + 1]]))
            ends = np.append(at[mine][1:], first[i + 1])
            special[int(i)] = self.ids_of([whole[a:b] for a, b in zip(at[mine], ends)])
        plain = ~np.isin(of, list(special))
        counts = np.bincount(of[plain], minlength=len(parts))
        ids, owner = found[0][plain], of[plain]
        if special:
            counts[list(special)] = [len(x) for x in special.values()]
            ids = np.concatenate([ids, *(np.array(x, np.int64) for x in special.values())])
            owner = np.concatenate([owner, *(np.full(len(x), i) for i, x in special.items())])
            ids = ids[np.argsort(owner, kind="stable")]
        return ids.astype(np.int32), counts

    def ids_of(self, path: list[str]) -> list[int]:
        out: list[int] = []
        unknown = False
        for piece in path:
            was, unknown = unknown, piece not in self.ids
            if not unknown:
                out.append(self.ids[piece])
            elif self.byte_fallback:
                out += [self.bytes[b] for b in piece.encode()]
            elif not was:
                out.append(self.unknown)
        return out

    def encode(self, column: pa.Array) -> pa.Array:
        """A list of ids for each text."""
        column = pc.replace_substring(column, MARK, " ")
        if self.prefix:
            column = pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), column, pa.scalar("", pa.large_string())))
        data, offsets = as_texts(column)
        starts = np.zeros(len(data) + 1, bool)
        if self.by_word and len(data):
            blank = data == 0x20
            starts[:-1] = blank
            starts[1:-1] &= ~blank[:-1]
            # Nor does a piece take in a character that has none, such as a line's end.
            lone = self.lone[data]
            starts[:-1] |= lone
            starts[1:] |= lone
        starts[offsets] = True
        starts = np.flatnonzero(starts[:-1])
        edges = np.append(starts, len(data))
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
        coded = parts.dictionary_encode()
        codes = coded.indices.to_numpy()
        found = [self.encode_parts(part) for _, part in chunks(coded.dictionary, SLICE)] or [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
        flat, sizes = (np.concatenate(x) for x in zip(*found))
        times = sizes[codes]
        ends = np.cumsum(times)
        ids = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(sizes) - sizes)[codes] - ends + times, times)]
        first = np.append(0, ends)[np.searchsorted(starts, offsets)]
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))

    def decode(self, column: pa.Array) -> pa.Array:
        """The text of each list of ids; bytes that are no valid text become replacement characters."""
        ids = column.flatten()
        first = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)))
        pieces = pa.array(self.surface, pa.large_binary()).take(ids)
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
        edges = ends[first] if len(ids) else np.zeros(len(first), np.int64)
        whole = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(edges), pieces.buffers()[2]])
        try:
            text = whole.cast(pa.large_string())
        except pa.ArrowInvalid:
            text = pa.array([b.decode(errors="replace") for b in whole.to_pylist()], pa.large_string())
        return pc.replace_substring_regex(text, "^ ", "") if self.prefix else text


class Lookup:
    """Values by 64-bit keys, -1 for others."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], 0), np.append(values[order], -1)
        self.shift = np.uint64(64 - max(16, len(keys).bit_length() + 4))
        self.may = np.zeros(1 << (64 - int(self.shift)), bool)
        self.may[(keys * _MIX) >> self.shift] = True

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        at = np.flatnonzero(self.may.take(((keys * _MIX) >> self.shift).view(np.int64)))
        place = np.searchsorted(self.keys[:-1], keys[at])
        out[at] = np.where(self.keys[place] == keys[at], self.values[place], -1)
        return out


class _Table:
    """The arcs of a transducer as arrays over the ids of pieces."""

    def __init__(self, of: Transducer):
        size = len(of.surface)
        self.weights = np.zeros(size)
        self.longest = of.longest
        usable = {p: i for p, i in of.ids.items() if not of.bpe or of.growth(p)[0]}
        if not of.bpe:
            self.weights[list(of.ids.values())] = [-of.scores[p] for p in of.ids]
        keys = np.zeros(len(usable), np.uint64)
        for n in range(of.longest):
            letters = np.array([ord(p[n]) if n < len(p) else 0 for p in usable], np.uint64)
            keys = np.where(letters > 0, (keys + letters) * _MIX, keys)
        self.pieces = Lookup(keys, np.array(list(usable.values()), np.int64))
        if of.bpe:
            self.joint_scores = np.array([of.scores.get(p, -np.inf) for p in of.ids])
            joints = [(of.ids[p[:i]], of.ids[p[i:]], n) for n, p in enumerate(of.ids) for i in range(1, len(p)) if p[:i] in of.ids and p[i:] in of.ids]
            one, two, joint = np.array(joints, np.int64).reshape(-1, 3).T
            self.joints = Lookup((one << 32 | two).view(np.uint64), joint)
            deepest = max(max(map(len, of.growth(p))) for p in usable)
            self.sides = []
            for side in (1, 0):
                ids, scores = np.full((size, deepest), -1, np.int64), np.full((size, deepest), -np.inf)
                for p, i in usable.items():
                    grown = of.growth(p)[side]
                    ids[i, :len(grown)] = [of.ids.get(q, 2**31 - 1) for q, _ in grown]
                    scores[i, :len(grown)] = [s for _, s in grown]
                self.sides.append((ids, scores))

    def match(self, letters: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The piece of n + 1 characters (row) that begins at each character (column) and stays before `ends`; -1: none."""
        out = np.full((self.longest, len(letters)), -1, np.int32)
        at, keys = np.arange(len(letters)), np.zeros(len(letters), np.uint64)
        for n in range(self.longest):
            inside = at + n < ends[at]
            at, keys = at[inside], keys[inside]
            keys = (keys + letters[at + n]) * _MIX
            out[n, at] = self.pieces[keys]
        return out

    def may_follow(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Transducer.may_follow for arrays of ids."""
        (ends, until), (begins, before) = self.sides
        out, at = np.ones(len(one), bool), np.arange(len(one))
        i, j = np.zeros(len(one), np.int64), np.zeros(len(one), np.int64)
        while len(at):
            a, b = until[one[at], i], before[two[at], j]
            joint = self.joints[(ends[one[at], i] << 32 | begins[two[at], j]).view(np.uint64)]
            score = np.where(joint >= 0, self.joint_scores[joint], -np.inf)
            barred = (joint >= 0) & (score > a) & (score >= b)
            out[at[barred]] = False
            more = ~barred & ((a > -np.inf) | (b > -np.inf))
            left = (a >= b)[more]
            at, i, j = at[more], i[more] + left, j[more] + ~left
        return out


class _Encode:
    """Encodes with a transducer that is compiled once in each Python worker; `check` decodes the ids again."""

    def __init__(self, model: bytes, check: bool = False):
        self.model, self.check, self.made = model, check, None

    def transducer(self) -> Transducer:
        self.made = self.made or Transducer(self.model)
        return self.made

    def __call__(self, part: pa.Array) -> list[pa.Array]:
        ids = self.transducer().encode(part)
        return [ids, pc.equal(self.transducer().decode(ids), part)] if self.check else [ids]


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", keep: Sequence[str] | None = None, check: bool = False) -> DataFrame:
    """docs (or its columns `keep`) with the array `ids` of each whole text; null and empty texts have no ids.

    With `check`, the column `same_text` tells whether the ids decode to the text again. Columns of docs with these names
    give way; repeated rows stay.
    """
    return map_texts(docs, _Encode(model, check), "ids array<int>" + ", same_text boolean" * check, text, keep, BATCH)


def decode_ids(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """`encoded` with the column `decoded`, the text of its ids; null ids give an empty text."""
    columns = [c for c in encoded.columns if c.lower() != "decoded"]
    names, at, coder = [f"c{i}" for i in range(len(columns))], columns.index(ids), _Encode(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                yield pa.RecordBatch.from_arrays([*part.columns, coder.transducer().decode(part.column(at))], [*columns, "decoded"])

    schema = encoded.select(*(encoded[f"`{c}`"] for c in columns)).schema.add("decoded", "string")
    return encoded.select(*(encoded[f"`{c}`"].alias(n) for c, n in zip(columns, names))).mapInArrow(decode, schema)
