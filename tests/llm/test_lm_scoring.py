import collections
import math
import random

from martforge.llm.lm_scoring import PAIR_PRIOR, WORD_PRIOR, cross_entropy_difference
from tests.llm.rows import ODD_TEXTS, WORDS, documents


def plain_loss(text, texts, vocabulary):
    """Mean loss per word of a smoothed word-pair model of ``texts``."""
    words, pairs = collections.Counter(), collections.Counter()
    for t in texts:
        chain = ["", *(t or "").split()]
        words.update(chain)
        pairs.update(zip(chain, chain[1:]))
    total, chain, loss = sum(words.values()) - len(texts), ["", *text.split()], 0.0
    for before, word in zip(chain, chain[1:]):
        alone = (words[word] + WORD_PRIOR) / (total + WORD_PRIOR * vocabulary)
        loss -= math.log((pairs[before, word] + PAIR_PRIOR * alone) / (words[before] + PAIR_PRIOR))
    return loss / (len(chain) - 1)


def test_losses_and_order(spark):
    draw = random.Random(9)
    texts = ODD_TEXTS + [" ".join(draw.choice(WORDS[:15] if i % 2 else WORDS[15:]) for _ in range(60)) for i in range(60)]
    targets = [i for i in range(len(ODD_TEXTS), 40) if (i - len(ODD_TEXTS)) % 2]
    wanted = spark.createDataFrame([(i, 1) for i in [*targets, targets[0], None]], "doc_id bigint, share int")
    found = {r.doc_id: r for r in cross_entropy_difference(documents(spark, texts), wanted).collect()}
    vocabulary = len({w for t in texts for w in (t or "").split()}) + 1
    for i, text in enumerate(texts):
        assert found[i].n_words == len((text or "").split())
        if not found[i].n_words:
            assert found[i].score is None
            continue
        target = plain_loss(text, [texts[j] for j in targets if j != i], vocabulary)
        background = plain_loss(text, texts[:i] + texts[i + 1:], vocabulary)
        assert abs(found[i].target_loss - target) < 1e-9 and abs(found[i].background_loss - background) < 1e-9
    unseen = [found[i].score for i in range(40, len(texts))]
    assert max(unseen[1 - (40 - len(ODD_TEXTS)) % 2::2]) < min(unseen[(40 - len(ODD_TEXTS)) % 2::2])


def test_empty_table(spark):
    docs = documents(spark, ["x"])
    assert cross_entropy_difference(docs.limit(0), docs.select("doc_id")).collect() == []


def test_labelled_documents_have_no_advantage(spark):
    draw = random.Random(4)
    # Every document repeats a few words of its own, which would favour it if it were scored by its own counts.
    texts = [" ".join([*(draw.choice(WORDS) for _ in range(60)), *[f"own{i} name{i}"] * 20]) for i in range(200)]
    wanted = spark.createDataFrame([(i,) for i in range(0, 200, 2)], "doc_id bigint")
    scores = [r.score for r in cross_entropy_difference(documents(spark, texts), wanted).orderBy("doc_id").collect()]
    assert abs(sum(scores[::2]) - sum(scores[1::2])) / 100 < 0.05
