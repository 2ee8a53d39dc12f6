import itertools
import random

from martforge.llm.token_counts import LongestMatch, token_counts
from tests.llm.rows import ODD_TEXTS, documents


def plain_count(word, initial, continuing):
    """Take the longest piece that fits, again and again."""
    at = pieces = 0
    while at < len(word):
        fitting = [p for p in (continuing if at else initial) if p and word.startswith(p, at)]
        if not fitting:
            return 1
        at += max(map(len, fitting))
        pieces += 1
    return pieces


def test_counts_equal_greedy_matching():
    draw = random.Random(2)
    for _ in range(60):
        pieces = [bytes(draw.choices(b"abc", k=draw.randrange(1, 6))) for _ in range(8)]
        initial, continuing = pieces[:5], pieces[3:] + [b"a"] * draw.randrange(2)
        automaton = LongestMatch(initial, continuing)
        for word in map(bytes, itertools.chain.from_iterable(itertools.product(b"abc", repeat=n) for n in range(1, 7))):
            assert automaton.count(word) == plain_count(word, initial, continuing), (initial, continuing, word)


def test_documents(spark):
    letters = [bytes([b]) for b in range(256)]
    initial, continuing = [*letters, b"one", b" two"], [*letters, b"wo"]
    found = {r.doc_id: r for r in token_counts(documents(spark, ODD_TEXTS), initial, continuing).collect()}
    assert (found[0].n_tokens, found[1].n_tokens, found[3].n_tokens, found[4].n_tokens, found[7].n_tokens) == (0, 0, 1, 2, 5000)
    assert token_counts(documents(spark, ["x"]).limit(0), initial, continuing).collect() == []
