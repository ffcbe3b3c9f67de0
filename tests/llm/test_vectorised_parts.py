"""The task-side parts of the corpus operators against brute force, on small invented texts."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece

from tessera.llm.decontamination import TestWindows
from tessera.llm.main_text import main_text
from tessera.llm.personal_data import SegmentField, all_spans, exact_spans, labelled_stretches, passes_luhn
from tessera.llm.repeated_text import repeated_windows
from tessera.llm.sentencepiece_bpe import Vocabulary
from tessera.llm.toxicity import LabelModel

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def covered_words(text, items, size):
    windows = {}
    for item, passage in items:
        words = WORD.findall(ascii_lower(passage))
        for start in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[start:start + size]), set()).add(item)
    words, hit, found = WORD.findall(ascii_lower(text)), set(), set()
    for length in {len(w) for w in windows}:
        for start in range(len(words) - length + 1):
            if (window := tuple(words[start:start + length])) in windows:
                found |= windows[window]
                hit.update(range(start, start + length))
    return len(words), len(hit), found


def test_benchmark_windows_equal_a_scan_of_all_windows():
    rng = random.Random(2)
    for _ in range(150):
        known = ["a", "b", "c", "É", "é", "d1", "Zz"][:rng.randint(1, 7)]
        words = lambda n: " ".join(rng.choice([*known, "q"]) for _ in range(n))
        items = [(str(i), rng.choice([None, "", "..", words(rng.randint(0, 9))])) for i in range(rng.randint(0, 8))]
        texts = [rng.choice([None, "", words(rng.randint(0, 60)), words(3)]) for _ in range(rng.randint(1, 12))]
        counts, spans, found = TestWindows(tuple(items), 4).mark(texts)
        got = [(n, sum(b - a for a, b in s), f) for n, s, f in zip(counts, spans, found)]
        assert got == [covered_words(t, items, 4) for t in texts]


def test_ids_and_texts_equal_the_sentencepiece_library():
    ours, library, rng = Vocabulary.load(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL), random.Random(1)
    texts = ["", "  ", " \n ", "\0\1", "a" * 5000, "ab" * 3000, "日本語" * 500, " " * 100, "▁▁ x▁", "\U0001F600\u200d é", "\t\t x", "<s>a</s>"]
    texts += ["".join(rng.choice("aeinrst  \n▁é=-_.日\U0001F601") for _ in range(rng.randint(1, 300))) for _ in range(500)]
    ids = ours.encode(texts)
    assert [i.tolist() for i in ids] == [library.encode(t) for t in texts]
    assert [ours.decode(i) if len(i) else "" for i in ids] == [library.decode(i.tolist()) for i in ids]


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    find = lambda pattern: [(m[0], m.span()) for m in re.finditer(pattern, text)]
    return ([(0, *s) for _, s in find(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")]
            + [(1, *s) for m, s in find(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)") if all(int(p) <= 255 for p in m.split("."))]
            + [(2, *s) for m, s in find(r"[0-9]([\x20-]?[0-9])+") if 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
            + [(3, *s) for m, s in find(r"\+[0-9][\x20().0-9-]+[0-9]") if 9 <= len(digits(m)) <= 15])


@pytest.mark.parametrize("letters", ["ab@.@.1", "0123456789 -", "+123 ().-", "12.0..3", "a@b.c@ .%+é\n1"])
def test_exact_spans_equal_the_plain_patterns(letters):
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 30)))
        assert exact_spans(text) == plain_spans(text)


def test_the_field_separates_a_phone_from_the_card_behind_it():
    rng = random.Random(4)  # all numbers and addresses are made up for the test

    def card():
        first = "".join(rng.choice("0123456789") for _ in range(15))
        return next(first + d for d in "0123456789" if passes_luhn(first + d))

    phone = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    texts = [f"so {rng.choice([card, phone, lambda: f'ab.{rng.randint(10, 99)}@mail.example.com', lambda: '10.2.30.4'])()} then" for _ in range(300)]
    field = SegmentField().train([x for t in texts for x in labelled_stretches(t)])
    a, b = phone(), card()
    exact, added = all_spans(f"so {a} {b} then", field)
    assert exact == [] and added == [(3, 3, 3 + len(a)), (2, 4 + len(a), 4 + len(a) + len(b))]
    wrong = b[:-1] + str((int(b[-1]) + 1) % 10)
    for text in (f"no {wrong} card", f"no {wrong}, {wrong} or {wrong}", "on 2024-01-15 12 people", "by 31/01/2024 1234567"):
        exact, added = all_spans(text, field)
        assert exact == [] and all(kind == 2 and passes_luhn("".join(c for c in text[a:b] if c.isdigit())) for kind, a, b in added if kind != 1)
        assert not any("/" in text[a:b] or "-" in text[a:b] for _, a, b in added)


def test_repeated_windows_equal_a_scan():
    rng = random.Random(5)
    for _ in range(100):
        parts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(20, 60))) for _ in range(4)]
        segments = list({b"".join(rng.choice(parts) for _ in range(4)) for _ in range(rng.randint(1, 6))})
        segments = [s for s in segments if len(s) >= 50]
        if not segments:
            continue
        docs = np.array([rng.randint(0, 5) for _ in segments])
        want = {(k, p + q) for k, s in enumerate(segments) for p in range(len(s) - 49)
                if any(s[p:p + 50] in other and docs[j] < docs[k] for j, other in enumerate(segments)) for q in range(50)}
        assert {(k, p) for k, a, b in repeated_windows(segments, docs) for p in range(a, b)} == want


def test_main_text_leaves_out_what_stands_beside_the_article():
    page = ("<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies, as all do.</div>"
            "<article><h1>Head &amp; line</h1><p>First,  <b>bold</b> part.<p>Second<br>line.</p><div class=comments><p>Nice, really nice!</p></div></article>"
            "<aside>More, and more</aside><script>var a = '</p>';</script><footer>&copy; 2024</footer></body></html>")
    assert main_text(page) == "Head & line\nFirst, bold part.\nSecond line."
    assert [main_text(p) for p in (None, "", "plain  text", "<p>a<!-- b", "<p title=\"x")] == ["", "", "plain text", "a", "<p title=\"x"]


def test_names_that_contain_a_listed_word_keep_the_article():
    text = "A first paragraph, long enough to count, with some commas."
    for page in (f"<div class='content-sidebar-wrap'><article><p>{text}</article></div>", f"<div class='layout has-sidebar'><div><p>{text}</div></div>",
                 f"<div id=search><main><p>{text}</main></div>", f"<div class=widget><p>{text}</div><p><a href=/>Home</a></p>"):
        assert main_text(page) == text
    assert main_text(f"<div><p>{text}</div><div class='post-comments'><article><p>{text * 9}</article></div><div class='site-footer'><p>{text}</div>") == text


def test_headlines_and_short_paragraphs_beside_the_best_element_stay():
    text = "A paragraph, long enough to count, with some commas, and more of them."
    inner = f"<div class=entry><p>{text}</p><p>{text}</p></div>"
    for entry in (inner, f"<div>{inner}</div>"):
        page = f"<div id=post><h1>Title</h1>{entry}<p>Short end.</p><p><a href=/>Next page</a></p></div>"
        assert main_text(page) == f"Title\n{text}\n{text}\nShort end."


def test_label_model_separates_toxic_votes_from_noise():
    rng = np.random.default_rng(0)
    toxic = rng.random(4000) < 0.1
    votes = (rng.random((4000, 16)) < np.where(toxic[:, None], 0.6, 0.01)).astype(np.int64)
    votes[:, 1] = votes[:, 0]  # a voter that copies another must not count twice
    model = LabelModel()
    assert ((model.fit(votes) > 0.5) == toxic).mean() > 0.99
    assert any({0, 1} <= set(block) for block in model.blocks)
