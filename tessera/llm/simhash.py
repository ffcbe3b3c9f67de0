"""Near-duplicate texts by SimHash fingerprints.

A fingerprint is embedded as its numbers of set bits in 32 segments of two
bits.  The Manhattan distance of two embeddings never exceeds the number of
bits in which the fingerprints differ, so a range join on a grid over the
embedding finds every close pair; the exact bit distance then decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, saved

SEED = 42
MAX_BITS = 3
_BLOCK = 65_536


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """Majority of each bit over the XXH64 of all runs of `shingle` words (A-Z in lower case), as a signed number.

    A text with fewer words is one run; without words the fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    ones = sum(np.unpackbits(hashes[k : k + _BLOCK].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
               for k in range(0, len(hashes), _BLOCK))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return compute(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _cells(groups: int = 8) -> list[int]:
    """Masks of the parts of the embedding that a grid cell fixes.

    Of at most three differing units, one half of the segments has at most
    one, and that one lies in one of `groups` groups: the others are equal.
    """
    width = 32 // groups
    return [_signed((0xFFFFFFFF ^ ((1 << width) - 1) << width * g) << half) for half in (0, 32) for g in range(groups)]


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs a < b of distinct `fingerprint` values that differ in at most `max_bits` (up to 3) bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError("the grid covers up to three differing bits")
    bits, next_bits, low = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1), F.lit(0x5555555555555555)
    one, two = bits.bitwiseXOR(next_bits).bitwiseAND(low), bits.bitwiseAND(next_bits).bitwiseAND(low)
    counts = one.bitwiseOR(F.shiftleft(two, 1))  # 0, 1 or 2 set bits in each segment
    cells = fingerprints.select("fingerprint", counts.alias("counts")).select(
        "fingerprint", F.posexplode(F.array(*(F.col("counts").bitwiseAND(F.lit(m)) for m in _cells()))).alias("part", "cell"))
    a, b = (cells.withColumnRenamed("fingerprint", name) for name in ("a", "b"))
    return a.join(b, ["part", "cell"]).where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b").distinct()


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `fingerprint` (long) and `component_id`.

    Texts are linked if their fingerprints differ in at most `max_bits` bits;
    `component_id` is the smallest id reachable by links.  Equal fingerprints
    are joined as one, so groups of copies never meet pair by pair.  Texts
    without words are linked like any other.  Other columns are left out.
    Rows with a null id take part; a group of only such rows has a null
    component.
    """
    rows = saved(docs.select(F.col(id_column), fingerprint(F.col(text_column), shingle).alias("fingerprint")))
    classes = saved(rows.groupBy("fingerprint").agg(F.min(id_column).alias("first")))
    named = connected_components(close_pairs(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = classes.join(named, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    found = saved(linked.join(smallest, "component").select("fingerprint", "component_id"))
    return rows.join(found, "fingerprint").select(id_column, "fingerprint", "component_id")
