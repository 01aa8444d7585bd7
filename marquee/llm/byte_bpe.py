"""Byte-level BPE encoding and decoding.

Texts are cut into pieces (a word with its leading blank, a run of digits, of
signs or of white space, an English contraction) and each piece is encoded on
its own by merging neighbouring byte strings in order of their rank.

The cuts are found without regular expressions. Every code point becomes one
of a few classes, and a small automaton reads the classes: its state before a
character tells whether a piece starts there. What a class does to the state
is a function on eight states, and composing such functions is associative,
so the states of a whole batch come from a scan over blocks, a column of all
blocks at a time in numpy. Pieces met before are looked up in a cache; new
ones are merged together, one merge of every piece at a time.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Classes of code points. White space depends on what follows it: SPACE is the
# blank before a visible character, LAST other white space before one, MORE
# white space before white space or the end. An apostrophe that would start a
# contraction of two or three characters is SHORT or LONG. RESET parts texts.
LETTER, NUMBER, SIGN, SPACE, LAST, MORE, SHORT, LONG, RESET = range(9)
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Letters and digits that Unicode 16 added to what Python 3.13 knows, as first and last code points.
NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
)
NEW_NUMBERS = (
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
)
SHORT_CONTRACTIONS = ("s", "t", "m", "d")
LONG_CONTRACTIONS = ("re", "ve", "ll")

# States: what the character before belongs to.
FRESH, IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_WHITE, AFTER_SPACE, ONE_LEFT, TWO_LEFT = range(8)
_BLOCK = 64
_CHUNK = 1 << 20
_CACHE = 1 << 18
_ROWS = 256
# Pieces with more bytes are merged one by one, in order of a heap.
_LONG = 2000


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at a character of class ``kind``."""
    if kind == RESET:
        return FRESH, True
    if state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    if kind in (SHORT, LONG):
        if state in (IN_SIGNS, AFTER_SPACE):
            return IN_SIGNS, False
        return (ONE_LEFT if kind == SHORT else TWO_LEFT), True
    if kind in (LETTER, NUMBER, SIGN):
        run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SIGN: IN_SIGNS}[kind]
        return run, state not in (run, AFTER_SPACE)
    if kind == MORE:
        return IN_WHITE, state != IN_WHITE
    return (AFTER_SPACE if kind == SPACE else FRESH), True


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tables: next state and start by (state, class), function by class, compositions, function values.

    The functions are those of the classes and all their compositions; they are few.
    """
    steps = [[_step(s, k) for k in range(9)] for s in range(8)]
    to = np.array([[x[0] for x in row] for row in steps], np.uint8)
    starts = np.array([[x[1] for x in row] for row in steps], bool)
    of_class = [tuple(to[:, k].tolist()) for k in range(9)]
    known = {f: i for i, f in enumerate(dict.fromkeys([tuple(range(8)), *of_class]))}
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in of_class:
            if (h := tuple(g[x] for x in f)) not in known:
                known[h] = len(known)
                todo.append(h)
    functions = list(known)
    then = np.array([[known.get(tuple(g[x] for x in f), 0) for g in functions] for f in functions], np.uint16)
    return to, starts, np.array([known[f] for f in of_class], np.uint16), then, np.array(functions, np.uint8)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, SIGN or MORE (any white space) by code point."""
    kinds = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    first = np.array([unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)])
    kinds[first == "L"] = LETTER
    kinds[first == "N"] = NUMBER
    for kind, added in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for start, end in added:
            kinds[start : end + 1] = kind
    kinds[[ord(c) for c in WHITE_SPACE]] = MORE
    return kinds


def _entry_states(functions: np.ndarray) -> np.ndarray:
    """State before each element when the functions are applied in turn, starting from FRESH."""
    _, _, _, then, value = _automaton()
    n = len(functions)
    if n <= _BLOCK:
        out, state = np.empty(n, np.uint8), FRESH
        for i, f in enumerate(functions.tolist()):
            out[i] = state
            state = value[f, state]
        return out
    blocks = -(-n // _BLOCK)
    grid = np.zeros(blocks * _BLOCK, np.uint16)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(blocks, _BLOCK).T)
    whole = grid[0]
    for row in grid[1:]:
        whole = then[whole, row]
    state = _entry_states(whole)
    out = np.empty(grid.shape, np.uint8)
    for i, row in enumerate(grid):
        out[i] = state
        state = value[row, state]
    return out.T.reshape(-1)[:n]


def piece_starts(points: np.ndarray, resets: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each code point; ``resets`` marks the characters that part texts."""
    to, starts, of_class, _, _ = _automaton()
    kinds = _classes()[points]
    kinds[resets] = RESET
    white = kinds == MORE
    before_visible = white.copy()
    before_visible[:-1] &= ~(white[1:] | resets[1:])
    before_visible[-1:] = False
    kinds[before_visible] = LAST
    kinds[before_visible & (points == ord(" "))] = SPACE
    quotes = np.flatnonzero((points == ord("'")) & ~resets)
    after = np.concatenate([np.where(resets, 0, points), [0, 0]])
    one, two = after[quotes + 1], after[quotes + 2]
    kinds[quotes[np.isin(one, [ord(c) for c in SHORT_CONTRACTIONS])]] = SHORT
    for pair in LONG_CONTRACTIONS:
        kinds[quotes[(one == ord(pair[0])) & (two == ord(pair[1]))]] = LONG
    return starts[_entry_states(of_class[kinds]), kinds]


class BytePairs:
    """Encoder and decoder for a table of byte strings by rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.cache: dict[str, bytes] = {}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = rank
        self.pairs = np.array(sorted(pairs) or [-1], np.int64)
        self.merged = np.array([pairs.get(k, -1) for k in self.pairs.tolist()], np.int32)
        self.none = max(ranks.values()) + 1
        by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [by_rank.get(i, b"") for i in range(self.none)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the joined pair, or ``none`` if no token is the two together."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], np.int32(self.none))

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids (32-bit) of each non-empty piece: the leftmost pair of least rank merges, again and again."""
        out = [b""] * len(pieces)
        todo = []
        for i, rank in enumerate(map(self.ranks.get, pieces)):
            if rank is None and len(pieces[i]) > _LONG:
                out[i] = self._merge_long(pieces[i])
            elif rank is None:
                todo.append(i)
            else:
                out[i] = rank.to_bytes(4, sys.byteorder)
        # Pieces of similar length go together, so that each group is a dense table.
        sizes = [len(pieces[i]) for i in todo]
        order = np.argsort(sizes, kind="stable").tolist()
        at = 0
        while at < len(order):
            width = sizes[order[at]] + sizes[order[at]] // 8
            end = at
            while end < len(order) and sizes[order[end]] <= width and (end == at or (end - at) * width < _CHUNK):
                end += 1
            places = [todo[i] for i in order[at:end]]
            self._merge_group([pieces[i] for i in places], places, out)
            at = end
        return out

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.merged.tolist()))

    def _merge_long(self, piece: bytes) -> bytes:
        """Token ids of a long piece. Each merge looks at two new pairs only, so time grows little faster than length."""
        known = self._rank_of_pair
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        # (rank, place, left, right); a pair that has changed since is passed over.
        pairs = zip(range(len(ids)), ids, ids[1:])
        waiting = [(known[k], i, a, b) for i, a, b in pairs if (k := a << 32 | b) in known]
        heapify(waiting)
        while waiting:
            rank, at, left, right = heappop(waiting)
            gone = after[at]
            if ids[at] != left or gone == len(ids) or ids[gone] != right:
                continue
            ids[at], ids[gone] = rank, -1
            after[at] = following = after[gone]
            if following < len(ids):
                before[following] = at
                if (key := rank << 32 | ids[following]) in known:
                    heappush(waiting, (known[key], at, rank, ids[following]))
            if (previous := before[at]) >= 0 and (key := ids[previous] << 32 | rank) in known:
                heappush(waiting, (known[key], previous, ids[previous], rank))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def _merge_group(self, pieces: list[bytes], places: list[int], out: list[bytes]) -> None:
        sizes = np.array([len(p) for p in pieces])
        width = int(sizes.max())
        inside = np.arange(width) < sizes[:, None]
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[inside] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full((len(pieces), width), self.none, np.int32)
        pair = inside[:, 1:]
        ranks[:, :-1][pair] = self._rank_of(ids[:, :-1][pair], ids[:, 1:][pair])
        rows = np.arange(len(pieces))
        places = np.array(places)
        columns = np.arange(width)
        while True:
            at = ranks.argmin(axis=1)
            best = ranks[rows, at]
            done = best == self.none
            if done.any():
                packed = ids[done].tobytes()
                ends = np.arange(done.sum()) * 4 * width
                for place, a, b in zip(places[done].tolist(), ends.tolist(), (ends + 4 * sizes[done]).tolist()):
                    out[place] = packed[a:b]
                if done.all():
                    return
                ids, ranks, sizes, places, at, best = (x[~done] for x in (ids, ranks, sizes, places, at, best))
                rows = rows[: len(ids)]
            # The merged token takes the left place, everything behind it moves up by one.
            ids[rows, at] = best
            behind = columns[:-1] > at[:, None]
            ids[:, :-1] = np.where(behind, ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(behind, ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = self.none
            sizes = sizes - 1
            has_next = at + 1 < sizes
            right = ids[rows, np.minimum(at + 1, width - 1)]
            ranks[rows, at] = np.where(has_next, self._rank_of(best, np.where(has_next, right, 0)), self.none)
            has_left = np.flatnonzero(at > 0)
            left = at[has_left] - 1
            ranks[has_left, left] = self._rank_of(ids[has_left, left], best[has_left])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        out: list[np.ndarray] = []
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size + len(texts[end]) < _CHUNK):
                size += len(texts[end]) + 1
                end += 1
            out += self._encode(texts[at:end])
            at = end
        return out

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        joined = "\n".join(texts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        resets = np.zeros(len(points), bool)
        resets[ends] = True
        cuts = np.flatnonzero(piece_starts(points, resets) | np.concatenate([[True], resets[:-1]]))
        cuts = cuts.tolist()
        pieces = [joined[a:b] for a, b in zip(cuts, [*cuts[1:], len(joined)])]
        # The piece at a text's end is the line break that parts it from the next.
        firsts = np.searchsorted(cuts, ends).tolist()
        cache = self.cache
        encoded = list(map(cache.get, pieces))
        if missing := [i for i, ids in enumerate(encoded) if ids is None]:
            new = list({pieces[i] for i in missing})
            found = dict(zip(new, self.merge([p.encode("utf-8", "replace") for p in new])))
            for i in missing:
                encoded[i] = found[pieces[i]]
            if len(cache) + len(found) > _CACHE:
                cache.clear()
            cache.update(found)
        starts = [0, *(i + 1 for i in firsts)]
        return [np.frombuffer(b"".join(encoded[a:b]), np.int32) for a, b in zip(starts, firsts)]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """First byte of each token in the encoded text, and the number of bytes at the end."""
        return np.concatenate([[0], np.cumsum(self.sizes[ids])]).astype(np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        if not len(ids):
            return b""
        offsets = self.offsets(ids)
        return self.bytes[np.arange(offsets[-1]) + np.repeat(self.starts[ids] - offsets[:-1], self.sizes[ids])].tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by byte string from a ``.tiktoken`` file: a base64 string and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


@lru_cache(maxsize=2)
def _pairs(name: str) -> BytePairs:
    return BytePairs(read_ranks(SparkFiles.get(name)))


def _slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows in smaller batches, so that few results are in memory at a time."""
    for batch in batches:
        for at in range(0, max(len(batch), 1), _ROWS):
            yield batch.iloc[at : at + _ROWS]


class Codec:
    """Columns that encode and decode text by the ranks in a file that the driver can read.

    The file is sent to every executor once. Null texts encode like empty
    ones, to no ids, and null ids decode to no bytes.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        spark.sparkContext.addFile(ranks_path)
        name = ranks_path.rstrip("/").rsplit("/", 1)[-1]

        @F.pandas_udf("array<int>")
        def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in _slices(texts):
                yield pd.Series(_pairs(name).encode([t or "" for t in batch]), dtype=object)

        @F.pandas_udf("binary")
        def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in _slices(ids):
                yield pd.Series([_pairs(name).decode(x if x is not None else np.empty(0, int)) for x in batch], dtype=object)

        @F.pandas_udf("array<long>")
        def offsets(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in _slices(ids):
                yield pd.Series([_pairs(name).offsets(x if x is not None else np.empty(0, int)) for x in batch], dtype=object)

        @F.pandas_udf("ids array<int>, decoded binary")
        def round_trip(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in _slices(texts):
                ids = _pairs(name).encode([t or "" for t in batch])
                yield pd.DataFrame({"ids": ids, "decoded": [_pairs(name).decode(x) for x in ids]})

        self._encode, self._decode, self._offsets, self._round_trip = encode, decode, offsets, round_trip

    def encode(self, text: Column | str) -> Column:
        """Token ids of ``text`` (array<int>)."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Bytes of ``ids`` (binary); those of whole texts are UTF-8."""
        return self._decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Ids of ``text`` and the bytes that they decode to (ids, decoded), in one pass through Python."""
        return self._round_trip(text)

    def offsets(self, ids: Column | str) -> Column:
        """Where each token starts in the text's UTF-8 bytes, then the text's length (array<long>)."""
        return self._offsets(ids)


def round_trip_digests(docs: DataFrame, codec: Codec) -> DataFrame:
    """Per document: doc_id, n_tokens, and SHA-256 of its ids (decimal, joined by blanks) and of its decoded bytes."""
    return docs.select("doc_id", codec.round_trip("text").alias("made")).select("doc_id", "made.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
