"""Phrases whose words occur together far more often than apart.

Candidates grow word by word from their prefixes, best first.  A phrase's score
can't exceed a thousand times the language's words over the count of its first
word, so prefixes that start with rare words are extended first, and a prefix
is left alone once its bound lies below the lowest score that still counts.
Each round reads the encoded texts once and counts the extensions of the chosen
prefixes; tasks look prefixes up in bit sets of a fixed size, whose false hits
cost rows but never change a count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import saved

LONGEST = 5
_SLOT_BITS = 29
_CHUNK_BYTES = 8_000_000
_FETCHES = 4
_STEP = 0x9E3779B97F4A7C15
_SPREAD = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_ZSTD = pa.Codec("zstd", 1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes that end a piece of text (. , ; : ! ? and line breaks), and those that only part words (blank and tab).
_ENDS, _GAPS = np.zeros(256, bool), np.zeros(256, bool)
_END_BYTES = b".,;:!?\n\x0b\x0c\r"
_ENDS[list(_END_BYTES)] = True
_GAPS[list(b" \t")] = True
_ENCODED = "lang string, words binary, codes binary, numbers binary, sizes array<long>"
_COUNTED = "lang string, phrase string, size int, slot int, n long"


def _slot(code: np.ndarray) -> np.ndarray:
    return (code * np.uint64(_SPREAD) >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)


def _word_code(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def phrase_slot(lang: str, words: list[str]) -> int:
    """Place of a phrase in the bit sets."""
    code = _word_code(lang.encode())
    for word in words:
        code = code * _STEP + _word_code(word.encode()) & _MASK
    return (code * _SPREAD & _MASK) >> 64 - _SLOT_BITS


def _encode(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    """One row for some texts of a language: their different words, the words' codes, and the texts as numbers of words, -1 where a piece ends."""
    data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    ends, word = _ENDS[data], ~(_ENDS | _GAPS)[data]
    start = np.flatnonzero(word & ~np.r_[False, word[:-1]])
    offsets = np.zeros(len(start) + 1, np.int32)
    np.cumsum(np.flatnonzero(word & ~np.r_[word[1:], False]) - start + 1, out=offsets[1:])
    found = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[word])]).dictionary_encode()
    known = found.dictionary.to_pylist()
    piece = np.cumsum(ends, dtype=np.int32)[start]
    numbers = np.insert(found.indices.to_numpy(), np.flatnonzero(np.diff(piece)) + 1, -1) if len(start) else np.empty(0, np.int32)
    codes = np.fromiter(map(_word_code, known), np.uint64, len(known))
    columns = [_ZSTD.compress(x, asbytes=True) for x in (b"\n".join(known), codes.tobytes(), numbers.astype(np.int32).tobytes())]
    sizes = [sum(map(len, known)) + max(0, len(known) - 1), len(known), len(numbers)]
    return pa.record_batch([pa.array([x]) for x in (lang, *columns)] + [pa.array([sizes], pa.list_(pa.int64()))], names=["lang", "words", "codes", "numbers", "sizes"])


def _encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts by language, some million bytes at a time."""
    waiting: dict[str, list[bytes]] = {}
    held: dict[str, int] = {}
    for batch in batches:
        rows = zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist())
        for lang, text in ((lang, part) for lang, text in rows for part in _cut(text)):
            waiting.setdefault(lang, []).append(text)
            held[lang] = held.get(lang, 0) + len(text)
            if sum(held.values()) > _CHUNK_BYTES:
                full = max(held, key=held.get)
                del held[full]
                yield _encode(full, waiting.pop(full))
    for lang, texts in waiting.items():
        yield _encode(lang, texts)


def _cut(text: bytes) -> Iterator[bytes]:
    """A long text in parts of some million bytes that end where a piece does."""
    while len(text) > _CHUNK_BYTES and (end := re.compile(b"[" + _END_BYTES + b"]").search(text, _CHUNK_BYTES)):
        yield text[: end.start()]
        text = text[end.end() :]
    yield text


class _Words:
    """Encoded texts of one language."""

    def __init__(self, row: dict):
        letters, words, numbers = row["sizes"]
        self.lang = row["lang"]
        self.known = _ZSTD.decompress(row["words"], letters, asbytes=True)
        self.codes = np.frombuffer(_ZSTD.decompress(row["codes"], 8 * words, asbytes=True), np.uint64) if words else np.empty(0, np.uint64)
        self.numbers = np.frombuffer(_ZSTD.decompress(row["numbers"], 4 * numbers, asbytes=True), np.int32) if numbers else np.empty(0, np.int32)
        self.start = np.uint64(_word_code(self.lang.encode()))

    def slots(self) -> np.ndarray:
        """Slot of each known word."""
        return _slot(np.uint64(int(self.start) * _STEP & _MASK) + self.codes)

    def rows(self, phrases: np.ndarray, slots: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        """Counted phrases, given as rows of word numbers."""
        known = pa.array(self.known.split(b"\n"), pa.binary())
        words = [known.take(pa.array(column)) for column in phrases.T]
        phrase = (pc.binary_join_element_wise(*words, b" ") if len(words) > 1 else words[0]).cast(pa.string())
        return pa.record_batch([pa.array([self.lang] * len(n)), phrase, pa.array(np.full(len(n), len(words), np.int32)), pa.array(slots), pa.array(n.astype(np.int64))],
                               names=["lang", "phrase", "size", "slot", "n"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield _Words(batch.slice(k, 1).to_pylist()[0])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _chunks(batches):
        if len(words.codes):
            yield words.rows(np.arange(len(words.codes))[:, None], words.slots(), np.bincount(words.numbers[words.numbers >= 0], minlength=len(words.codes)))


class BitSet:
    """Slots of some phrases, as bits of a size that suits their number but has a bound."""

    def __init__(self, bits: np.ndarray, shift: int, sizes: set[int]):
        self.bits, self.shift, self.sizes = bits, shift, sizes

    def holds(self, slots: np.ndarray) -> np.ndarray:
        slots = slots >> self.shift
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _count_chosen(batches: Iterator[pa.RecordBatch], common: BitSet, grown: BitSet, asked: BitSet) -> Iterator[pa.RecordBatch]:
    """Counts of phrases that extend a grown one by a word on either side, or are asked for themselves; other words than common ones part phrases."""
    for words in _chunks(batches):
        inside = np.r_[common.holds(words.slots()), False][words.numbers]
        number = words.numbers[inside].astype(np.int64)
        run = np.cumsum(~inside, dtype=np.int32)[inside]
        count = len(number)
        last = np.flatnonzero(np.diff(run, append=-1))
        left = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(count) + 1
        of_words = words.codes[number]
        code, chosen = np.full(count, words.start), np.zeros(count, bool)
        for size in range(1, min(LONGEST, count) + 1):
            code = code[: count - size + 1] * np.uint64(_STEP) + of_words[size - 1 :]
            wanted = chosen[: len(code)]  # the phrase of one word less that starts here
            if size > 2:
                wanted |= chosen[1 : len(code) + 1]
            slots = _slot(code)
            if size in asked.sizes:
                wanted |= asked.holds(slots)
            at = np.flatnonzero(wanted & (left[: len(code)] >= size))
            if size > 1 and len(at):
                label = number[at]
                for k in range(1, size):  # numbers of different phrases stay below the number of places
                    label = np.unique(label, return_inverse=True)[1] * len(words.codes) + number[at + k]
                _, first, n = np.unique(label, return_index=True, return_counts=True)
                yield words.rows(number[at[first][:, None] + np.arange(size)], slots[at[first]], n)
            chosen = grown.holds(slots) if size in grown.sizes else np.zeros(len(code), bool)


def _bit_set(phrases: DataFrame) -> BitSet:
    """Slots of `phrases` (size, slot) as a bit set of at most 64 MB, built on the executors in pieces of 4 kB and fetched in a few jobs."""
    sizes = phrases.groupBy("size").count().collect()  # five rows at most
    used = min(_SLOT_BITS, max(20, 6 + sum(row["count"] for row in sizes).bit_length()))
    slot = F.shiftright("slot", _SLOT_BITS - used)
    pieces = phrases.groupBy(F.shiftright(slot, 15).alias("piece")).agg(F.bitmap_construct_agg(slot.bitwiseAND((1 << 15) - 1).cast("long")).alias("bits"))
    found = np.zeros((1 << used - 15, 4096), np.uint8)
    for row in pieces.coalesce(_FETCHES).toLocalIterator():  # one job for each partition
        found[row.piece] = np.frombuffer(row.bits, np.uint8)
    return BitSet(found.reshape(-1), _SLOT_BITS - used, {row["size"] for row in sizes})


def _slots_of(lang: str, phrase: str) -> Column:
    @F.pandas_udf("int")
    def compute(langs: pd.Series, phrases: pd.Series) -> pd.Series:
        return pd.Series([phrase_slot(lang, phrase.split(" ")) for lang, phrase in zip(langs, phrases)], dtype="int32")

    return compute(lang, phrase)


def _part(first: int | Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), F.lit(first) if isinstance(first, int) else first, size), " ")


def _product(a: str, b: str) -> Column:
    return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")


def _scored(phrases: DataFrame, known: DataFrame, totals: DataFrame) -> DataFrame:
    """`phrases` with the lowest-scoring of the cuts whose parts are both counted, and the number of such cuts."""
    counts = known.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    cuts = phrases.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("*", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for name, size in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.withColumnRenamed("part", name).withColumnRenamed("part_n", size), ["lang", name])
    cuts = cuts.join(totals, "lang").withColumn("thousandfold", F.col("a") * 1000).withColumn("above", _product("thousandfold", "total")).withColumn("below", _product("l", "r"))
    cuts = cuts.withColumn("score", F.expr("above DIV below"))
    return cuts.groupBy("lang", "phrase", "size", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.count("*").alias("cuts")).select(
        "lang", "phrase", "size", "a", "n", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), F.col("cut.score").alias("score"), "cuts")


def mine_phrases(docs: DataFrame, top: int = 2_000, least: int = 100, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The `top` phrases of each language by how much more often their words occur together than apart.

    Texts are cut at . , ; : ! ? and line breaks, and at blanks and tabs into
    words, A to Z in lower case.  A phrase has two to five words and occurs at
    least `least` times.  Cut in two, it scores 1000 * a * n / (l * r) rounded
    down, with a, l and r the counts of phrase and parts and n that of all words
    of the language; the lowest-scoring cut counts, the first of equal ones.
    Phrases that never occur outside one longer phrase are left out.

    Returns `lang`, `rank` (from 1), `phrase`, `a`, `l`, `r`, `n` and `score`;
    equal scores are ordered by count, then by the phrase's bytes.  Null texts
    are empty, a null language is `und`, repeated rows count each time, other
    columns are ignored, and no text gives no phrase.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text")).where("text != ''")
    encoded = saved(texts.mapInArrow(_encode_all, _ENCODED))
    words = saved(encoded.mapInArrow(_count_words, _COUNTED).groupBy("lang", "phrase", "size", "slot").agg(F.sum("n").alias("n")))
    totals = saved(words.groupBy("lang").agg(F.sum("n").alias("total")))
    firsts = saved(words.where(F.col("n") >= least).join(totals, "lang").select("lang", F.col("phrase").alias("word"), F.col("n").alias("word_n"), F.expr("CAST(1000 AS BIGINT) * total DIV n").alias("bound")))
    known = saved(words.where(F.col("n") >= least).withColumn("grown", F.lit(False)))
    common = _bit_set(known)
    # rare first words come first: those that make up a quarter of a language's words, then ever larger steps towards the most frequent ones
    octaves = firsts.groupBy("lang", F.floor(F.log2("word_n")).alias("octave")).agg(F.sum("word_n").alias("n"))
    reach = Window.partitionBy("lang").orderBy("octave")
    start = saved(octaves.withColumn("so_far", F.sum("n").over(reach)).join(totals, "lang").where("4 * so_far >= total").groupBy("lang").agg(F.min("octave").alias("start")))
    best, turn = None, 0
    while True:
        waiting = known.where(~F.col("grown")).withColumn("word", F.substring_index("phrase", " ", 1)).join(firsts, ["lang", "word"]).join(start, "lang", "left")
        if best is not None:
            lowest = best.where(F.col("rank") == top).select("lang", F.col("score").alias("lowest"))
            waiting = waiting.join(lowest, "lang", "left").where("bound >= coalesce(lowest, 0)")
        waiting = saved(waiting.select("lang", "phrase", "size", "slot", (F.coalesce(F.floor(F.log2("word_n")) - F.col("start"), F.lit(0))).alias("distance")))
        nearest = waiting.agg(F.min("distance")).first()[0]
        if nearest is None:
            break
        turn = max(turn, nearest)
        chosen = waiting.where(F.col("distance") <= turn)
        turn = 2 * turn + 3
        rests = chosen.where("size > 2").select("lang", "phrase", F.col("size").alias("whole"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("size"))
        rests = rests.select("lang", _part(F.col("whole") - F.col("size") + 1, F.col("size")).alias("phrase")).distinct().join(known.select("lang", "phrase"), ["lang", "phrase"], "left_anti")
        rests = saved(rests.select((F.size(F.split("phrase", " "))).alias("size"), _slots_of("lang", "phrase").alias("slot")))
        sets = spark.sparkContext.broadcast((common, _bit_set(chosen.where(F.col("size") < LONGEST)), _bit_set(rests)))
        counted = encoded.mapInArrow(lambda batches: _count_chosen(batches, *sets.value), _COUNTED).groupBy("lang", "phrase", "size", "slot").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        marks = [known, counted.withColumn("grown", F.lit(False)), chosen.select("lang", "phrase", "size", "slot", F.lit(0).cast("long").alias("n"), F.lit(True).alias("grown"))]
        known = saved(reduce(DataFrame.unionByName, marks).groupBy("lang", "phrase", "size", "slot").agg(F.max("n").alias("n"), F.max("grown").alias("grown")))
        sets.destroy()
        best = saved(_best(known, totals, top))
    return _ranked(best, top) if best is not None else _ranked(_best(known, totals, top), top)


def _best(known: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The best phrases among those whose parts and extensions are counted."""
    longer = known.where("size > 2").select("lang", "n", F.explode(F.array(_part(1, F.col("size") - 1), _part(2, F.col("size") - 1))).alias("phrase"))
    held = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    alone = known.where("grown AND size > 1").join(held, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n").select("lang", "phrase", "size", "n")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return _scored(alone, known, totals).where("cuts = size - 1").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _ranked(best: DataFrame, top: int) -> DataFrame:
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
