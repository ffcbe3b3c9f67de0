"""SentencePiece BPE encoding and decoding as vectorised merge rounds.

A chunk of texts is cut into words where no vocabulary piece can cross, and
the words not met before are encoded together: their characters lie in one
flat symbol array, every round finds each word's best-ranked adjacent pair,
merges all its leftmost occurrences in all words at once and compacts the
array, until no word has a pair left.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_NO_PAIR = np.iinfo(np.int64).max
_SHIFT = np.int64(1 << 22)  # above every piece id plus code point
_CHUNK_CHARS = 1_000_000
_KNOWN_WORDS = 300_000


def _one_mark_per_byte(error: UnicodeError):
    return "�", error.start + 1


codecs.register_error("sentencepiece", _one_mark_per_byte)


class KnownWords:
    """Ids of the words met so far in a task, in one flat array; emptied when it would hold more than 300,000 words."""

    def __init__(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.starts = self.counts = np.empty(0, np.int64)

    def add(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids])

    def ids_of(self, words: list[str]) -> np.ndarray:
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        counts = self.counts[at]
        offsets = np.repeat(self.starts[at] - np.cumsum(counts) + counts, counts)
        return self.ids[offsets + np.arange(len(offsets))]


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a BPE model with byte fallback; a few hundred kilobytes, whatever the corpus."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: str  # per piece: n normal, b byte, c control, u unknown

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a model; raises ValueError for a kind of model whose encoding differs from the one built here."""
        import sentencepiece

        with open(model_file, "rb") as f:
            model = sentencepiece.SentencePieceProcessor(model_proto=f.read())
        n = model.get_piece_size()
        kinds = "".join("c" if model.is_control(i) else "u" if model.is_unknown(i) else "b" if model.is_byte(i)
                        else "x" if model.is_unused(i) else "n" for i in range(n))
        found = cls(tuple(model.id_to_piece(i) for i in range(n)), tuple(model.get_score(i) for i in range(n)), kinds)
        probe = "ﬁ  x\t "
        if "x" in kinds or kinds.count("b") != 256 or model.decode(model.encode(probe)) != probe:
            raise ValueError("needs a model with byte fallback, without normalisation or unused pieces")
        if found.encode([probe])[0].tolist() != model.encode(probe):
            raise ValueError("the model isn't a BPE model with a leading space")
        return found

    @cached_property
    def ids(self) -> dict[str, int]:
        return {p: i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == "n"}

    @cached_property
    def first_byte(self) -> int:
        return self.kinds.index("b")

    @cached_property
    def char_ids(self) -> np.ndarray:
        """Symbol of every code point: the piece's id, or beyond all ids where no piece is that character."""
        table = np.arange(0x110000, dtype=np.int64) + len(self.pieces)
        for p, i in self.ids.items():
            if len(p) == 1:
                table[ord(p)] = i
        return table

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted pair keys, their ranks and merged pieces; by rank, whether a merge can give rise to a better pair."""
        rank = {s: r for r, s in enumerate(sorted({self.scores[i] for i in self.ids.values()}, reverse=True))}
        symbol = lambda s: self.ids.get(s, len(self.pieces) + ord(s) if len(s) == 1 else None)
        found, early = [], np.zeros(len(rank) + 1, bool)
        for piece, i in self.ids.items():
            r = rank[self.scores[i]]
            for cut in range(1, len(piece)):
                a, b = symbol(piece[:cut]), symbol(piece[cut:])
                if a is not None and b is not None:
                    found.append((a * int(_SHIFT) + b, r, i))
                for part in (a, b):
                    if part is not None and part < len(self.pieces) and rank[self.scores[part]] >= r:
                        early[rank[self.scores[part]]] = True
        table = np.array(sorted(found), dtype=np.int64).reshape(-1, 3)
        return table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy(), early

    @cached_property
    def cuts(self) -> re.Pattern:
        """Words: no piece has a space after another character, and none holds a line break."""
        crossing = any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in self.ids)
        return re.compile("(?s:.+)") if crossing else re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    @cached_property
    def texts(self) -> list[str]:
        """What each id decodes to; bytes from 0x80 on are escaped until their run is whole."""
        out = [p.replace(SPACE, " ") if k == "n" else " ⁇ " if k == "u" else "" for p, k in zip(self.pieces, self.kinds)]
        for b in range(256):
            out[self.first_byte + b] = chr(b) if b < 0x80 else chr(0xDC00 + b)
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, ranks, merged, _ = self.merges
        wanted = left * _SHIFT + right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        hit = keys[at] == wanted
        return np.where(hit, ranks[at], _NO_PAIR), merged[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and each word's number of ids (words: not empty, spaces escaped)."""
        early = self.merges[3]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.char_ids[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        rank, into = self._between(symbols, word)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(rank, starts)
            over = np.repeat(best == _NO_PAIR, lengths)
            if over.any():  # words without a pair leave the arrays
                done_symbols.append(symbols[over])
                done_words.append(word[over])
                symbols, word, rank, into = symbols[~over], word[~over], rank[~over], into[~over]
                continue
            hit = np.flatnonzero(rank == np.repeat(best, lengths))
            first = np.r_[True, word[hit[1:]] != word[hit[:-1]]]
            run = np.r_[True, hit[1:] != hit[:-1] + 1] | first
            place = np.arange(len(hit)) - np.flatnonzero(run)[np.cumsum(run) - 1]
            hit = hit[(place % 2 == 0) & (first | ~early[rank[hit]])]
            symbols[hit] = into[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            new = np.cumsum(keep)[hit] - 1
            symbols, word, rank, into = symbols[keep], word[keep], rank[keep], into[keep]
            for at in (new, new[new > 0] - 1):  # only pairs beside a merge change
                inside = at + 1 < len(word)
                rank[at[~inside]] = _NO_PAIR
                at = at[inside]
                found, into[at] = self._ranks(symbols[at], symbols[at + 1])
                rank[at] = np.where(word[at] == word[at + 1], found, _NO_PAIR)
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]
        top = len(self.pieces)
        if (rare := np.flatnonzero(symbols >= top)).size:  # characters that are no piece become their bytes
            spelled = [[self.first_byte + b for b in chr(s - top).encode()] for s in symbols[rare].tolist()]
            times = np.ones(len(symbols), np.int64)
            times[rare] = list(map(len, spelled))
            symbols, word = np.repeat(symbols, times), np.repeat(word, times)
            symbols[symbols >= top] = np.concatenate(spelled)
        return symbols.astype(np.int32), np.bincount(word, minlength=len(words))

    def _between(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rank, into = np.full(len(symbols), _NO_PAIR), np.zeros(len(symbols), np.int64)
        if len(symbols) > 1:
            found, into[:-1] = self._ranks(symbols[:-1], symbols[1:])
            rank[:-1] = np.where(word[:-1] == word[1:], found, _NO_PAIR)
        return rank, into

    def encode(self, texts: list[str], known: KnownWords | None = None) -> list[np.ndarray]:
        """Ids of whole texts, without begin or end ids.  `known` carries words over from earlier calls."""
        known = KnownWords() if known is None else known
        split = [self.cuts.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = [w for w in set().union(*split) if w not in known.number]
        if len(known.number) + len(new) > _KNOWN_WORDS:
            known.__init__()
            new = list(set().union(*split))
        if new:
            known.add(new, *self.encode_words(new))
        return [known.ids_of(words) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids, as the library's decode: one leading space goes, bytes that form no character become U+FFFD."""
        text = "".join(map(self.texts.__getitem__, ids.tolist()))
        first = next((self.pieces[i] for i in ids.tolist() if self.kinds[i] != "c"), "")
        text = text[1:] if first.startswith(SPACE) else text
        try:
            text.encode()
        except UnicodeEncodeError:
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "sentencepiece")
        return text


def _chunks(texts: pd.Series) -> Iterator[list[str]]:
    """Lists of texts of about a million characters, so that word lists stay small whatever the batch holds."""
    chunk, size = [], 0
    for t in texts:
        chunk.append(t or "")
        size += len(chunk[-1])
        if size >= _CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def encode_text(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of a text column as array<int>; null and empty texts give an empty array."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = KnownWords()
        for texts in batches:
            yield pd.Series([ids for chunk in _chunks(texts) for ids in vocabulary.encode(chunk, known)], dtype=object)

    return encode(text)


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of an array<int> column of token ids; null and empty arrays give an empty text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for arrays in batches:
            yield pd.Series(["" if a is None or not len(a) else vocabulary.decode(np.asarray(a)) for a in arrays], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `ids` and the text `decoded` from them.

    Other columns are left out, so none can clash.  Null and empty texts have
    no ids; repeated rows and null ids are kept as they are.
    """
    encoded = docs.select(F.col(id_column), encode_text(F.col(text_column), vocabulary).alias("ids"))
    return encoded.withColumn("decoded", decode_ids(F.col("ids"), vocabulary))
