import random
import re

import numpy as np

from martforge.llm.personal_data import (
    KINDS, Tagger, describe_spans, find_personal_data, is_valid, label_text, labelled_spans, pattern_spans, passes_luhn, train_tagger,
)
from tests.llm.rows import ODD_TEXTS, documents, sentence

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def made_data(draw: random.Random) -> tuple[str, str]:
    """Invented personal data of one kind."""
    kind = draw.choice(KINDS)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    if kind == "card":
        start = "4" + digits(14)
        return kind, next(start + d for d in "0123456789" if passes_luhn(start + d))
    return kind, {"email": f"{draw.choice(['ann', 'bo', 'cy'])}.{digits(2)}@mail{digits(1)}.example.com",
                  "ip": ".".join(str(draw.randrange(256)) for _ in range(4)), "phone": f"+1 ({digits(3)}) 555-{digits(4)}"}[kind]


def test_patterns_match_plain_search():
    draw = random.Random(1)
    for _ in range(20000):
        text = "".join(draw.choice("12 55.-+()@ab_.é") for _ in range(draw.randrange(40)))
        found = [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text)
                 if kind == "email" or is_valid(kind, m.group())]
        assert pattern_spans(text) == sorted(found, key=lambda s: (s[1], KINDS.index(s[0]))), text


def test_long_words_are_no_burden():
    for text in ("a" * 3_000_000 + "@", "1" * 3_000_000, "999." * 1_000_000, "+1" + " " * 1_000_000, "@" * 300_000):
        assert pattern_spans(text) == []


def test_gradient():
    draw = np.random.default_rng(2)
    tagger = Tagger([w.astype(np.float64) for w in Tagger.fresh(size=5).weights])
    windows, labels = draw.integers(0, 129, (3, 7)), draw.integers(0, 9, (3, 7))
    slopes = tagger.loss_and_gradient(windows, labels)[1]
    for weight, slope in zip(tagger.weights, slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, losses = weight[at], []
        for step in (1e-5, -1e-5):
            weight[at] = before + step
            losses.append(tagger.loss_and_gradient(windows, labels)[0])
        weight[at] = before
        assert abs((losses[0] - losses[1]) / 2e-5 - slope[at]) < 1e-6


def test_spans_and_labels():
    spans = [("email", 0, 3), ("email", 3, 5), ("phone", 7, 8)]
    assert labelled_spans(label_text(9, spans)) == spans and labelled_spans(label_text(4, [])) == []


def test_finds_what_patterns_find_and_more(spark):
    draw, texts = random.Random(3), list(ODD_TEXTS)
    for _ in range(600):
        texts.append(f"{sentence(draw, 12)} {made_data(draw)[1]} {sentence(draw, 9)} {draw.randrange(1, 3000)} {sentence(draw, 5)}")
    clean = [f"{sentence(draw, 20)} {draw.randrange(1, 3000)} {sentence(draw, 20)}" for _ in range(100)]
    # Made up for the test: phone numbers without a country code, which no pattern covers.
    hidden = [f"{sentence(draw, 30)} ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)} {sentence(draw, 3)}" for _ in range(100)]
    texts += clean + hidden
    docs = documents(spark, texts)
    found = {r.doc_id: r.spans for r in find_personal_data(docs, train_tagger(docs)).collect()}
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in found[i] if s.by_pattern] == pattern_spans(text or "")
    first = len(texts) - 200
    assert sum(bool(found[i]) for i in range(first, first + 100)) <= 2
    right = sum([(s.kind, texts[i][s.start:s.end]) for s in found[i]] == [("phone", re.search(r"\(.*?-\d+", texts[i]).group())]
                for i in range(first + 100, len(texts)))
    assert right >= 90


def test_description_and_empty_table(spark):
    docs = documents(spark, ["to a@b.cd and 1.2.3.4", None])
    rows = {r.doc_id: r for r in describe_spans(find_personal_data(docs, Tagger.fresh())).collect()}
    assert (rows[0].n_email, rows[0].n_ip, rows[0].n_card, rows[0].n_phone) == (1, 1, 0, 0)
    assert rows[0].spans.startswith("email:3:9,ip:14:21") and rows[1].spans == ""
    assert find_personal_data(docs.limit(0), train_tagger(docs.limit(0))).collect() == []
