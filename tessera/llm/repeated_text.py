"""Text that repeats across documents, removed after suffix sorting.

A string of 50 bytes counts as repeated in a document if it also starts in a
document with a smaller id.  All windows of 50 bytes whose smallest 24-byte
hash is equal form runs; equal windows have equal hashes, so only runs whose
hash occurs in several documents are compared.  Those are dealt out by hash,
and each share sorts its windows deep-shallow: a multikey sort to a shallow
depth, then blind tries over what is still equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import saved

LENGTH = 50
_GRAM = 24
_SHALLOW = 16
_CHUNK_BYTES = 4_000_000
_SHARE_BYTES = 4_000_000
_BYTE_STEPS = np.array([1 << 8 * k for k in range(1, 8)], np.uint64)
_ZSTD = pa.Codec("zstd", 1)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one big-endian number."""
    return np.ndarray((len(data) - 7,), ">u8", data.data, strides=(1,)).astype(np.uint64)


def runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of `texts` in runs of one hash: joined bytes, first window, window behind the last, hash, number of the text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    count = len(data) - LENGTH + 1
    if count < 1:
        return data, *(np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.int64))
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words, size = _words(data), len(data) - _GRAM + 1
    low = words[:size] * np.uint64(0x9E3779B97F4A7C15) ^ words[8 : size + 8] * np.uint64(0xC2B2AE3D27D4EB4F)
    low = (low ^ low >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) ^ words[16 : size + 16] * np.uint64(0x94D049BB133111EB)
    low = (low ^ low >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    span, width = 1, LENGTH - _GRAM + 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    low = np.minimum(low[:count], low[width - span : width - span + count])
    inside = text[:count] == text[LENGTH - 1 :]
    new = (low[1:] != low[:-1]) | (text[1:count] != text[: count - 1]) | (inside[1:] != inside[:-1])
    first = np.r_[0, np.flatnonzero(new) + 1]
    behind = np.r_[first[1:], count]
    kept = inside[first]
    first, behind = first[kept], behind[kept]
    return data, first, behind, low[first], text[first]


def deep_shallow_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number of each window's class of equal windows, in sorted order of the windows.

    The windows are sorted by their first 16 bytes.  Groups that are still
    equal then grow blind tries, all side by side: a node skips the bytes that
    its windows share and branches on the next one that tells them apart.
    """
    words = _words(data)
    high, low = words[starts], words[starts + 8]
    order = np.lexsort((low, high))
    new = np.r_[True, (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])]
    open_rows = np.arange(len(order))  # places in `order` whose group may still split
    depth = np.full(len(order), _SHALLOW)
    while True:
        group = np.cumsum(new) - 1
        several = np.bincount(group)[group[open_rows]] > 1
        open_rows = open_rows[several & (depth[open_rows] < LENGTH)]
        if not len(open_rows):
            break
        mine = group[open_rows]
        edge = np.flatnonzero(np.r_[True, mine[1:] != mine[:-1]])
        size = np.diff(np.r_[edge, len(mine)])
        at = starts[order[open_rows]]
        shift = np.minimum(depth[open_rows], LENGTH - 8)  # bytes before the depth are equal, so reading them again is harmless
        next_word = words[at + shift]
        differs = np.bitwise_or.reduceat(next_word ^ np.repeat(next_word[edge], size), edge)
        branch = np.repeat(differs, size)
        equal = branch == 0
        depth[open_rows[equal]] = shift[equal] + 8
        if equal.all():
            continue
        place = np.searchsorted(_BYTE_STEPS, branch[~equal], "right")  # of the first byte that differs
        byte = next_word[~equal] >> (8 * place).astype(np.uint64) & np.uint64(255)
        rows, mine = open_rows[~equal], mine[~equal]
        by_branch = np.lexsort((byte, mine))
        order[rows] = order[rows][by_branch]
        byte = byte[by_branch]
        new[rows[1:]] |= (byte[1:] != byte[:-1]) | (mine[1:] != mine[:-1])
    classes = np.empty(len(order), np.int64)
    classes[order] = np.cumsum(new) - 1
    return classes


def repeated_windows(segments: list[bytes], docs: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Bytes [start, end) of each segment (its number comes first) under windows that also start in a segment of a smaller document."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    begin = np.cumsum(sizes) - sizes
    windows = sizes - LENGTH + 1
    segment = np.repeat(np.arange(len(segments)), windows)
    starts = np.arange(len(segment)) + np.repeat(begin - np.cumsum(windows) + windows, windows)
    classes = deep_shallow_classes(data, starts)
    smallest = np.full(classes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, classes, docs[segment])
    hit = np.flatnonzero(smallest[classes] < docs[segment])
    if len(hit):
        new = np.r_[True, (np.diff(hit) > 1) | (np.diff(segment[hit]) > 0)]
        first, last = hit[new], hit[np.r_[new[1:], True]]
        yield from zip(segment[first].tolist(), (starts[first] - begin[segment[first]]).tolist(), (starts[last] - begin[segment[first]] + LENGTH).tolist())


def _chunks(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows with their texts unpacked, about two million bytes at a time."""
    if len(rows):
        for _, part in rows.groupby(rows["size"].cumsum() // _CHUNK_BYTES, sort=False):
            yield part.assign(data=[_ZSTD.decompress(d, n, asbytes=True) if n else b"" for d, n in zip(part["packed"], part["size"])])


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        texts = [(t or "").encode() for t in rows["text"]]
        yield pd.DataFrame({"id": rows["id"], "size": [len(t) for t in texts], "packed": [_ZSTD.compress(t, asbytes=True) for t in texts]})


def _find_hashes(batches: Iterator[pd.DataFrame], shares: int) -> Iterator[pd.DataFrame]:
    """Per share of the hashes: those of one document here (with its id), those of several, and for the latter all ids.

    Inside a share, 32 bits tell hashes apart; ids are kept as distances from the smallest.
    """
    for rows in batches:
        for part in _chunks(rows[rows["id"].notna()]):
            ids = part["id"].to_numpy(np.int64)
            if not len(ids):
                continue
            base = int(ids.min())
            away = (ids - base).astype(np.min_scalar_type(int(ids.max()) - base))
            _, _, _, hashes, text = runs(part["data"].tolist())
            share, low, away = (hashes >> np.uint64(32)) % np.uint64(shares), hashes.astype(np.uint32), away[text]
            order = np.lexsort((away, low, share))
            share, low, away = share[order], low[order], away[order]
            same = (share[1:] == share[:-1]) & (low[1:] == low[:-1])
            once = np.r_[True, ~(same & (away[1:] == away[:-1]))][: len(low)]
            share, low, away = share[once], low[once], away[once]
            several = np.r_[False, (share[1:] == share[:-1]) & (low[1:] == low[:-1])][: len(low)]
            several |= np.r_[several[1:], False][: len(low)]
            edges = np.r_[0, np.flatnonzero(np.diff(share)) + 1, len(share)]
            packed = []
            for a, b in zip(edges[:-1], edges[1:]):
                if b > a:
                    more = several[a:b]
                    packed.append((int(share[a]), base, away.itemsize, low[a:b][~more].tobytes(), away[a:b][~more].tobytes(), low[a:b][more].tobytes(), away[a:b][more].tobytes()))
            yield pd.DataFrame(packed, columns=["share", "base", "width", "one", "one_ids", "more", "more_ids"])


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _ids(rows: pd.DataFrame, column: str) -> np.ndarray:
    return np.concatenate([base + np.frombuffer(away, f"u{width}").astype(np.int64) for base, width, away in zip(rows["base"], rows["width"], rows[column])])


def _shared_hashes(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents and hashes of one share, where the hash occurs in several documents."""
    one, ids, more = _joined(rows["one"], np.uint32), _ids(rows, "one_ids"), _joined(rows["more"], np.uint32)
    order = np.argsort(one, kind="stable")
    one, ids = one[order], ids[order]
    if len(one):
        edge = np.flatnonzero(np.r_[True, one[1:] != one[:-1]])
        size = np.diff(np.r_[edge, len(one)])
        shared = np.repeat(np.minimum.reduceat(ids, edge) < np.maximum.reduceat(ids, edge), size) | np.isin(one, more)
        one, ids = one[shared], ids[shared]
    share = int(rows["share"].iloc[0])
    return pd.DataFrame({"id": np.r_[ids, _ids(rows, "more_ids")], "hash": share << 32 | np.r_[one, more].astype(np.int64)})


def _cut_segments(batches: Iterator[pd.DataFrame], shares: int) -> Iterator[pd.DataFrame]:
    """Runs with a shared hash, per share: each text once with the smallest document here, and the others' places as repeated."""
    for rows in batches:
        for part in _chunks(rows):
            ids, texts = part["id"].to_numpy(np.int64), part["data"].tolist()
            data, first, behind, hashes, text = runs(texts)
            mark, hashes = np.uint64(0x9E3779B97F4A7C15), (hashes >> np.uint64(32)) % np.uint64(shares) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
            wanted = [np.asarray(h, np.int64).view(np.uint64) + np.uint64(k * int(mark) % 2**64) for k, h in enumerate(part["hashes"])]
            kept = np.flatnonzero(np.isin(hashes + text.astype(np.uint64) * mark, np.concatenate(wanted)))
            before, whole = np.cumsum([0, *map(len, texts)]), data.tobytes()
            groups: dict[int, dict[bytes, list[tuple[int, int]]]] = {}
            repeated: dict[int, list[int]] = {}
            for a, b, h, k in sorted(zip(first[kept].tolist(), behind[kept].tolist(), hashes[kept].tolist(), text[kept].tolist()), key=lambda r: ids[r[3]]):
                share, segment, place = h >> 32, whole[a : b + LENGTH - 1], (int(ids[k]), int(a - before[k]))
                known = groups.setdefault(share, {}).setdefault(segment, [])
                if known and known[0][0] < place[0]:
                    repeated.setdefault(share, []).extend((*place, place[1] + len(segment)))
                else:  # a document may hold it more than once
                    known.append(place)
            for share, segments in groups.items():
                each = [(segment, place) for segment, places in segments.items() for place in places]
                joined = b"".join(s for s, _ in each)
                yield pd.DataFrame({"share": [share], "segments": [_ZSTD.compress(joined, asbytes=True)], "sizes": [np.array([len(s) for s, _ in each], np.int32).tobytes()],
                                    "places": [np.array([p for _, p in each], np.int64).tobytes()], "repeated": [np.array(repeated.get(share, []), np.int64).tobytes()]})


def _compare_segments(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated bytes [start, end) of one share's segments, by document."""
    sizes, places = _joined(rows["sizes"], np.int32), _joined(rows["places"], np.int64).reshape(-1, 2)
    whole = b"".join(_ZSTD.decompress(s, int(np.frombuffer(n, np.int32).sum()), asbytes=True) for s, n in zip(rows["segments"], rows["sizes"]))
    ends = np.cumsum(sizes, dtype=np.int64)
    found = [tuple(r) for r in _joined(rows["repeated"], np.int64).reshape(-1, 3).tolist()]
    first: dict[bytes, list[tuple[int, int]]] = {}
    for k in np.argsort(places[:, 0], kind="stable").tolist():
        segment, place = whole[ends[k] - sizes[k] : ends[k]], tuple(places[k].tolist())
        known = first.setdefault(segment, [])
        if known and known[0][0] < place[0]:
            found.append((*place, place[1] + len(segment)))
        else:
            known.append(place)
    if len(first) > 1:
        owners = list(first.values())
        for k, start, end in repeated_windows(list(first), np.array([places[0][0] for places in owners])):
            found += [(doc, at + start, at + end) for doc, at in owners[k]]
    return pd.DataFrame(found, columns=["id", "start", "end"])


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for part in _chunks(rows):
            spans, kept = [], []
            for data, starts, ends in zip(part["data"], part["starts"], part["ends"]):
                merged: list[list[int]] = []
                for start, end in sorted(zip(starts, ends)) if starts is not None else ():
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], int(end))
                    else:
                        merged.append([int(start), int(end)])
                borders = [0, *(b for span in merged for b in span), len(data)]
                spans.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
            yield pd.DataFrame({"id": part["id"], "n_bytes": part["size"], "spans": spans, "kept": kept})


def remove_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `n_bytes`, the removed `spans` (merged [start, end) bytes) and the bytes `kept`.

    Every byte under a 50-byte string that also starts in a document with a
    smaller id goes; strings are judged on the texts as given and never cross
    documents.  Null texts are empty.  Rows of one id are one document and keep
    what they share; rows without an id lose nothing and take nothing away.
    Other columns are left out.

    Equal texts are searched once: a later copy is removed whole, or kept whole
    if it is shorter than the strings.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = 1 + total // _SHARE_BYTES
    packed = texts.mapInPandas(_pack, "id long, size long, packed binary")
    digests = texts.where("id IS NOT NULL").select("id", F.octet_length("text").alias("size"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"))
    alike = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    copies = digests.join(alike, "digest").groupBy("id").agg(F.min("first").alias("first"), F.max("size").alias("size"), F.min("digest").alias("low"), F.max("digest").alias("high"), F.count("*").alias("rows"))
    whole = digests.groupBy("id").agg(F.count("*").alias("all_rows"))
    copies = saved(copies.where("first < id AND low = high").join(whole, "id").where("rows = all_rows").select("id", "size"))
    hashes = packed.join(copies.select("id"), "id", "left_anti").mapInPandas(lambda b: _find_hashes(b, shares), "share long, base long, width int, one binary, one_ids binary, more binary, more_ids binary")
    shared = hashes.groupBy("share").applyInPandas(_shared_hashes, "id long, hash long").groupBy("id").agg(F.collect_list("hash").alias("hashes"))
    segments = packed.join(shared, "id").mapInPandas(
        lambda b: _cut_segments(b, shares), "share long, segments binary, sizes binary, places binary, repeated binary")
    repeated = segments.groupBy("share").applyInPandas(_compare_segments, "id long, start long, end long")
    repeated = repeated.unionByName(copies.where(F.col("size") >= LENGTH).select("id", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end")))
    removed = repeated.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    found = packed.join(removed, "id", "left").mapInPandas(_remove, "id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
    return found.withColumnRenamed("id", id_column)
