"""Benchmark passages in training texts, found through an FM-index per shard of texts.

A shard is a chunk of documents inside a task.  Words that no test item uses
can't be part of a match, so each shard indexes only stretches of known words
that are long enough for a window.  Its FM-index is a wavelet matrix over the
Burrows-Wheeler transform with sampled suffix positions: all windows are
searched backward at once, their occurrences located, and the covered words
merged into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SHARD_BYTES = 4_000_000
_SAMPLED = 8
_END, _GAP, _FIRST = 0, 1, 2  # symbols: end of the index, end of a stretch, first word


def words_of(text: str | None) -> list[bytes]:
    """Words of letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return _WORD.findall((text or "").encode().lower())


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    rank, step = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        key = rank * (len(rank) + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.r_[0, np.cumsum(ordered[1:] != ordered[:-1])]
        rank = np.empty_like(rank)
        rank[order] = fresh
        step *= 2
        if fresh[-1] == len(rank) - 1 or step >= len(rank):
            return order


class FMIndex:
    """Index of one symbol sequence that ends with a symbol smaller than all others."""

    def __init__(self, symbols: np.ndarray) -> None:
        order = suffix_order(symbols)
        self.transform = symbols[order - 1]
        self.before = np.r_[0, np.cumsum(np.bincount(symbols))]  # suffixes that start with a smaller symbol
        self.sampled = order % _SAMPLED == 0
        self.position = order  # read at sampled rows only
        self.levels = []
        left = self.transform
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (left >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(~ones)]))
            left = np.concatenate([left[~ones], left[ones]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        start = np.zeros_like(row)
        for bit, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start, row = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (start, row))
        return row - start

    def search(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that start with each window (right-aligned rows of symbols)."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.transform))
        for back in range(1, windows.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbol = windows[live, -back]
            known = symbol < len(self.before) - 1
            high[live[~known]] = 0
            live, symbol = live[known], symbol[known]
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, walking back to the next sampled position."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(walking := np.flatnonzero(~self.sampled[rows])):
            symbol = self.transform[rows[walking]]
            rows[walking] = self.before[symbol] + self.rank(symbol, rows[walking])
            steps[walking] += 1
        return self.position[rows] + steps


@dataclass(frozen=True)
class TestWindows:
    """All windows of a block of test items."""

    __test__ = False
    items: tuple[tuple[str | None, str | None], ...]
    size: int

    @cached_property
    def numbers(self) -> dict[bytes, int]:
        return {w: k + _FIRST for k, w in enumerate(sorted({w for _, text in self.items for w in words_of(text)}))}

    @cached_property
    def windows(self) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        """Distinct windows as right-aligned rows of word numbers, their lengths, and the ids of the items with each."""
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in self.items:
            numbers = [self.numbers[w] for w in words_of(text)]
            for start in range(max(1, len(numbers) - self.size + 1) if numbers else 0):
                found.setdefault(tuple(numbers[start : start + self.size]), set()).update([item] if item is not None else [])
        rows = np.zeros((len(found), self.size), np.int64)
        for row, window in zip(rows, found):
            row[-len(window) :] = window
        return rows, np.fromiter(map(len, found), np.int64, len(found)), [sorted(i) for i in found.values()]

    def mark(self, texts: list[str | None]) -> tuple[list[int], list[list[tuple[int, int]]], list[set[str]]]:
        """Per text: number of words, merged spans of words inside a window's occurrence, ids of the items found."""
        get = self.numbers.get
        symbols = [np.fromiter(map(get, words, repeat(0)), np.int64, len(words)) for words in map(words_of, texts)]
        counts, spans, items = [len(s) for s in symbols], [[] for _ in texts], [set() for _ in texts]
        windows, lengths, ids = self.windows
        if not len(windows):
            return counts, spans, items
        # stretches of known words: a zero after each text keeps them apart
        flat = np.concatenate([x for s in symbols for x in (s, [0])]).astype(np.int64)
        edges = np.flatnonzero(np.diff(np.r_[0, flat != 0, 0]))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= lengths.min()
        starts, ends = starts[long], ends[long]
        if not len(starts):
            return counts, spans, items
        sizes = ends - starts + 1  # with the gap behind
        shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        origin = shift + np.arange(len(shift))
        indexed = np.where(flat[origin] == 0, _GAP, flat[origin])
        # a stretch ends at the first unknown word, so what lies behind it is that zero
        index = FMIndex(np.r_[indexed, _END])
        low, high = index.search(windows, lengths)
        times = high - low
        window = np.repeat(np.arange(len(windows)), times)
        at = origin[index.locate(np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(window)))]
        cover = np.zeros(len(flat) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + lengths[window], -1)
        edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(cover) > 0]))
        first = np.r_[0, np.cumsum(np.array(counts) + 1)]
        for start, end in edges.reshape(-1, 2).tolist():
            k = int(np.searchsorted(first, start, "right")) - 1
            spans[k].append((start - int(first[k]), end - int(first[k])))
        for k, w in {*zip((np.searchsorted(first, at, "right") - 1).tolist(), window.tolist())}:
            items[k].update(ids[w])
        return counts, spans, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(benchmark: DataFrame, size: int, max_chars: int) -> Iterator[TestWindows]:
    """Test items in blocks of bounded size; one block is on the driver at a time."""
    block, chars = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((row[0], row[1]))
        chars += len(row[1] or "")
        if chars >= max_chars:
            yield TestWindows(tuple(block), size)
            block, chars = [], 0
    if block:
        yield TestWindows(tuple(block), size)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20, max_chars: int = 20_000_000) -> DataFrame:
    """Adds to every row of `docs` what it shares with `benchmark` (item_id, text).

    Added columns: n_words; spans, merged [start, end) ranges of words inside
    an occurrence of `window` consecutive words of an item (an item with fewer
    is one window); n_hit, the words in them; items, ids of the items found,
    sorted as strings; contaminated, whether the hit words are at least one in
    `share`.  Input columns of these names are replaced.  Null texts have no
    words; items without words match nothing, items without an id count as
    hits but aren't listed.

    The benchmark is searched in blocks of about `max_chars` characters, each
    one more narrow pass over the documents; nothing is shuffled.
    """
    added = {"n_words": T.LongType(), "n_hit": T.LongType(), "contaminated": T.BooleanType(), "items": T.ArrayType(T.StringType()),
             "spans": T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))}
    kept = docs.drop(*added)
    found = kept.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.lit(False).alias("contaminated"),
                        F.lit(None).cast(added["items"]).alias("items"), F.lit(None).cast(added["spans"]).alias("spans"))
    for block in _blocks(benchmark, window, max_chars) if benchmark.take(1) else [TestWindows((), window)]:

        def mark(batches: Iterator[pd.DataFrame], block: TestWindows = block) -> Iterator[pd.DataFrame]:
            for rows in batches:
                sizes = rows["text"].map(lambda t: len(t or "")).cumsum() // _SHARD_BYTES
                for _, shard in rows.groupby(sizes, sort=False):
                    counts, spans, items = block.mark(shard["text"].tolist())
                    spans = [_merged([*new, *((s["start"], s["end"]) for s in old if old is not None)]) if old is not None else new
                             for new, old in zip(spans, shard["spans"])]
                    hit = [sum(end - start for start, end in s) for s in spans]
                    yield shard.assign(
                        n_words=counts, n_hit=hit, contaminated=[h > 0 and share * h >= n for h, n in zip(hit, counts)],
                        items=[sorted(new.union(old if old is not None else ())) for new, old in zip(items, shard["items"])],
                        spans=[[{"start": a, "end": b} for a, b in s] for s in spans])

        found = found.mapInPandas(mark, found.schema)
    return found
