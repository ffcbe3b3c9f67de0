"""Personal data in texts: exact patterns, and a semi-Markov conditional random field that adds what they miss.

The field scores whole candidate segments (how many digits, dots and spaces a
segment has, how it starts and ends, whether it would cut a word, passes a
card's checksum or holds a date) for each kind of data.  A dynamic program over entities of bounded length then picks
the best set of segments, their borders and kinds together.  It is trained on
stretches of the corpus itself whose segments the exact patterns label.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # number of the kind, start, end (code points, end exclusive)

_EMAIL_CHARS = re.compile(r"[A-Za-z0-9._%+@-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, in linear time however long a run of letters is."""
    if "@" not in text:
        return
    for run in _EMAIL_CHARS.finditer(text):
        start, at = run.start(), text.find("@", run.start(), run.end())
        while at >= 0:
            domain = _DOMAIN.match(text, at + 1) if at > start else None
            if domain:
                yield start, domain.end()
            start = domain.end() if domain else at + 1
            at = text.find("@", start, run.end())


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by kind and start."""
    found: list[Span] = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return found


_TRIGGER = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")
_TOKEN = re.compile(r"[^\W\d_]+|\d+|\s|.", re.S)
_LONGEST = 14  # tokens of an entity
_LEAST_DIGITS = 7
_BLOCK = 4_096  # tokens scored at a time


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring words with digits or @ that could hold personal data."""
    start = end = -1
    for trigger in _TRIGGER.finditer(text):
        at = trigger.start()
        if at < end:
            continue
        word = max(text.rfind(c, max(end, 0), at) for c in " \n\t\r") + 1 or max(end, 0)
        space = _SPACE.search(text, at)
        if start < 0 or word > end + 1 or "\n" in text[end:word]:
            if start >= 0 and _worth(text[start:end]):
                yield start, end
            start = word
        end = space.start() if space else len(text)
    if start >= 0 and _worth(text[start:end]):
        yield start, end


def _worth(stretch: str) -> bool:
    return "@" in stretch or len(_NO_DIGIT.sub("", stretch)) >= _LEAST_DIGITS


#: Upper bounds of the count buckets of a segment, by what is counted.
_BUCKETS = {"digits": (0, 3, 6, 8, 11, 12, 16, 19), "letters": (0, 2, 20), "at": (0, 1), "dots": (0, 1, 2, 3), "spaces": (0, 3), "other": (0, 1, 4), "groups": (0, 1, 3, 4, 5)}
_ENDS = 5  # kinds of token: digits, letters, plus sign, space, other
_FORMS = sum(len(b) + 1 for b in _BUCKETS.values()) + 2 * _ENDS + 2 + 1  # first number of: no card's checksum, checksum of a card, no date inside, date inside
_WIDTH, _COLUMNS = _FORMS + 4, len(_BUCKETS) + 6


def segment_features(tokens: list[str]) -> np.ndarray:
    """Numbers of the features that are on, for the segment of each start and length: [token, length - 1, feature]."""
    n = len(tokens)
    digit = np.array([t[0].isdecimal() for t in tokens])
    letter = np.array([t[0].isalpha() for t in tokens])
    size = np.fromiter(map(len, tokens), np.int64, n)
    is_ = lambda c: np.array([t == c for t in tokens])
    space = np.array([t.isspace() for t in tokens])
    counts = {"digits": digit * size, "letters": letter * size, "at": is_("@"), "dots": is_("."), "spaces": space,
              "other": ~(digit | letter | space | is_("@") | is_(".")), "groups": digit}
    first = np.arange(n)[:, None]
    last = np.minimum(first + np.arange(_LONGEST), n - 1)
    out, base = [], 0
    for name, bounds in _BUCKETS.items():
        total = np.r_[0, np.cumsum(counts[name])]
        out.append(base + np.searchsorted(bounds, total[last + 1] - total[first]))
        base += len(bounds) + 1
    kind = np.where(digit, 0, np.where(letter, 1, np.where(is_("+"), 2, np.where(space, 3, 4))))
    out += [np.broadcast_to(base + kind[first], last.shape), base + _ENDS + kind[last]]
    base += 2 * _ENDS
    joined = np.r_[False, (digit | letter)[1:] & (digit | letter | is_(".") | is_("@"))[:-1], False]  # a border here cuts a word
    out += [np.where(joined[first], base, base + 2) + 0 * last, np.where(joined[last + 1], base + 1, base + 2)]
    digits = np.r_[0, np.cumsum(counts["digits"])]
    digits = digits[last + 1] - digits[first]
    card = digit[first] & digit[last] & (digits >= 13) & (digits <= 19)
    for start, length in zip(*np.nonzero(card)):
        card[start, length] = passes_luhn("".join(t for t in tokens[start : start + length + 1] if t[0].isdecimal()))
    dates = np.zeros(n, np.int64)  # of the forms 2024-01-31 and 31/01/2024, by their first token
    if n > 4:
        parts = [np.where(digit, size, 0)[k : n - 4 + k] for k in (0, 2, 4)]
        apart = ~(digit | letter | space)
        middle = apart[1 : n - 3] & apart[3 : n - 1] & (parts[1] == 2)
        dates[: n - 4] = middle & ((parts[0] == 4) & (parts[2] == 2) | (parts[0] == 2) & (parts[2] == 4))
    dates = np.r_[0, np.cumsum(dates)]
    out += [_FORMS + card, _FORMS + 2 + (dates[np.maximum(last - 3, first)] > dates[first])]
    return np.stack(out, axis=-1)


def _impossible(features: np.ndarray) -> np.ndarray:
    """Kinds that a segment can't be: a card whose checksum fails, a card or phone number with a date inside."""
    out = np.zeros((*features.shape[:-1], len(KINDS)), bool)
    date = features[..., -1] == _FORMS + 3
    out[..., KINDS.index("card")] = date | (features[..., -2] == _FORMS)
    out[..., KINDS.index("phone")] = date
    return out


class SegmentField:
    """Weights per feature and kind; text outside entities scores zero."""

    def __init__(self, weights: np.ndarray | None = None) -> None:
        self.weights = np.zeros((_WIDTH, len(KINDS))) if weights is None else weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        out = self.weights[features].sum(axis=-2)
        out[_impossible(features)] = -1e9
        n = len(features)
        out[np.arange(n)[:, None] + np.arange(_LONGEST) >= n] = -1e9  # would reach beyond the stretch
        return out

    def segments(self, tokens: list[str]) -> list[tuple[int, int, int]]:
        """Best set of segments as (kind, first token, end token)."""
        ending: dict[int, list[tuple[int, float, int]]] = {}
        for block in range(0, len(tokens), _BLOCK):  # with one token before and an entity's length behind
            skip = min(block, 1)
            scores = self.scores(segment_features(tokens[block - skip : block + _BLOCK + _LONGEST]))[skip : skip + _BLOCK]
            kinds, best = scores.argmax(axis=2), scores.max(axis=2)
            for start, length in zip(*(x.tolist() for x in np.nonzero(best > 0))):
                ending.setdefault(block + start + length + 1, []).append((block + start, float(best[start, length]), int(kinds[start, length])))
        total, back = [0.0] * (len(tokens) + 1), [(-1, 0)] * (len(tokens) + 1)
        for end in range(1, len(tokens) + 1):
            total[end] = total[end - 1]
            for start, score, kind in ending.get(end, ()):
                if total[start] + score > total[end]:
                    total[end], back[end] = total[start] + score, (start, kind)
        found, end = [], len(tokens)
        while end > 0:
            start, kind = back[end]
            if start >= 0:
                found.append((kind, start, end))
                end = start
            else:
                end -= 1
        return found[::-1]

    def train(self, examples: list[tuple[list[str], list[tuple[int, int, int]]]], steps: int = 100, ridge: float = 2e-3) -> SegmentField:
        """Maximise the conditional likelihood of labelled stretches by gradient steps (Adam)."""
        examples = [x for x in examples if x[0]]
        if not examples:
            return self
        width = max(len(tokens) for tokens, _ in examples)
        shape = (len(examples), width, _LONGEST)
        features, allowed = np.zeros((*shape, _COLUMNS), np.int64), np.zeros(shape, bool)
        gold = np.zeros((*shape, len(KINDS)))
        for k, (tokens, segments) in enumerate(examples):
            n = len(tokens)
            features[k, :n] = segment_features(tokens)
            allowed[k, :n] = np.arange(n)[:, None] + np.arange(_LONGEST) < n
            for kind, start, end in segments:
                gold[k, start, end - start - 1, kind] = 1
        features, gold = features[allowed], gold[allowed]
        never = _impossible(features)
        moment, spread = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, steps + 1):
            scores = self.weights[features].sum(axis=1)
            scores[never] = -1e9
            slope = np.zeros_like(self.weights)
            left = (gold - self._expected(scores, allowed)) / len(examples)
            for column in features.T:
                for kind in range(len(KINDS)):
                    slope[:, kind] += np.bincount(column, left[:, kind], _WIDTH)
            slope -= ridge * self.weights
            moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            self.weights += 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        return self

    def _expected(self, scores: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """Probability of each segment and kind, from sums over all segmentations forward and backward."""
        count, width, longest = allowed.shape
        by_segment = np.full(allowed.shape, -np.inf)
        by_segment[allowed] = np.logaddexp.reduce(scores, axis=1)
        ahead = np.zeros((count, width + 1))
        for end in range(1, width + 1):
            parts = [ahead[:, end - 1], *(ahead[:, end - n] + by_segment[:, end - n, n - 1] for n in range(1, min(longest, end) + 1))]
            ahead[:, end] = np.logaddexp.reduce(parts, axis=0)
        behind = np.zeros((count, width + longest + 1))
        for start in range(width - 1, -1, -1):
            parts = [behind[:, start + 1], *(behind[:, start + n] + by_segment[:, start, n - 1] for n in range(1, min(longest, width - start) + 1))]
            behind[:, start] = np.logaddexp.reduce(parts, axis=0)
        example, start, length = np.nonzero(allowed)
        around = ahead[example, start] + behind[example, start + length + 1] - behind[example, 0]
        return np.exp(scores + around[:, None])


def labelled_stretches(text: str) -> Iterator[tuple[list[str], list[tuple[int, int, int]]]]:
    """Short stretches as tokens, with the exact patterns' spans as segments."""
    spans = exact_spans(text)
    for start, end in stretches(text):
        tokens = _TOKEN.findall(text[start:end])
        borders = {start + int(b): k for k, b in enumerate(np.r_[0, np.cumsum(list(map(len, tokens)))])}
        inside = sorted((a, b, kind) for kind, a, b in spans if a < end and b > start)
        apart = all(x[1] <= y[0] for x, y in zip(inside, inside[1:]))
        if len(tokens) <= 40 and apart and all(a in borders and b in borders and borders[b] - borders[a] <= _LONGEST for a, b, _ in inside):
            yield tokens, [(kind, borders[a], borders[b]) for a, b, kind in inside]


def train_field(docs: DataFrame, max_rows: int = 5_000) -> SegmentField:
    """Train on the stretches of about `max_rows` texts with digits or @, chosen by a hash of the text.

    At most 2,000 of them are used; a corpus without any gives a field that adds nothing.
    """
    total = docs.count()
    part = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1e6 * min(1, max_rows / max(1, total)))).where(F.col("text").rlike("[0-9@]"))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [text[a:b] for text in rows["text"] for a, b in stretches(text)]
            yield pd.DataFrame({"stretch": [s for s in found if len(s) <= 80]}, dtype=object)

    sample = part.select("text").mapInPandas(examples, "stretch string").distinct().orderBy(F.xxhash64("stretch"), "stretch").limit(2_000).collect()
    return SegmentField().train([x for r in sample for x in labelled_stretches(r.stretch)])


def all_spans(text: str, field: SegmentField) -> tuple[list[Span], list[Span]]:
    """Exact spans, and the field's spans that touch none of them."""
    exact = exact_spans(text)
    taken, added = sorted((a, b) for _, a, b in exact), []
    reach = list(accumulate((b for _, b in taken), max))
    for start, end in stretches(text):
        tokens = _TOKEN.findall(text[start:end])
        borders = start + np.r_[0, np.cumsum(list(map(len, tokens)))]
        for kind, a, b in field.segments(tokens):
            span = (kind, int(borders[a]), int(borders[b]))
            before = bisect_left(taken, (span[2],))  # exact spans that start before its end
            if not before or reach[before - 1] <= span[1]:
                added.append(span)
    return exact, added


def personal_data_spans(text: Column, field: SegmentField) -> Column:
    """Struct of `exact` and `added` spans of a text column, each array<struct<kind, start, end>>; null texts have none."""

    @F.pandas_udf("exact array<struct<kind:string,start:int,end:int>>, added array<struct<kind:string,start:int,end:int>>")
    def find(texts: pd.Series) -> pd.DataFrame:
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]
        found = [all_spans(t or "", field) for t in texts]
        return pd.DataFrame({"exact": [named(e) for e, _ in found], "added": [named(a) for _, a in found]}, dtype=object)

    return find(text)


def mask_personal_data(text: Column, field: SegmentField) -> Column:
    """The text with each span replaced by its kind in angle brackets, as <email>; null stays null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _masked(t, [s for part in all_spans(t, field) for s in part]) for t in texts], dtype=object)

    return mask(text)


def _masked(text: str, spans: list[Span]) -> str:
    parts, end = [], 0
    for start, stop, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= end:
            parts += [text[end:start], f"<{KINDS[kind]}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])
