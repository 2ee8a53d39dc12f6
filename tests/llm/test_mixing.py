import random

from martforge.llm import mixing
from martforge.llm.mixing import mix_documents, mixed_sizes
from tests.llm.rows import documents, sentence


def plain_targets(sizes, weights=(5, 2, 1), budget=1.5, passes=2):
    """Share the budget by weight; cut what exceeds a source's limit and share that again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()) * budget, {}
    while True:
        free = [s for s in names if s not in fixed]
        rate = (total - sum(fixed.values())) / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if weight[s] * rate > passes * sizes[s]]
        if not over:
            return fixed | {s: weight[s] * rate for s in free}
        fixed |= {s: passes * sizes[s] for s in over}


def made_documents(spark):
    draw = random.Random(8)
    sources = [draw.choice(["news"] * 6 + ["Books", "forum", "ünits", None, "wiki"]) for _ in range(600)]
    texts = [sentence(draw, draw.randrange(1, 40)) for _ in sources]
    return documents(spark, [None, "", *texts], ["news", "empty", *sources])


def test_targets_and_amounts(spark):
    docs = made_documents(spark)
    rows, found = docs.collect(), {r.doc_id: r for r in mixed_sizes(docs).collect()}
    sizes, taken = {}, {}
    for row in rows:
        assert found[row.doc_id].size == len((row.text or "").split())
        sizes[row.source] = sizes.get(row.source, 0) + found[row.doc_id].size
        taken[row.source] = taken.get(row.source, 0) + found[row.doc_id].taken
        assert found[row.doc_id].taken in [k * found[row.doc_id].size for k in (0, 1, 2)]
    targets = plain_targets(sizes)
    for row in rows:
        assert found[row.doc_id].source_size == sizes[row.source]
        assert abs(found[row.doc_id].target - targets[row.source]) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 80 for s in sizes)


def test_rows_of_the_mix_agree_with_the_amounts_and_with_a_rerun(spark):
    docs = made_documents(spark)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    words = {}
    for row in mixed.collect():
        words[row.doc_id] = words.get(row.doc_id, 0) + len(row.text.split())
    again = {r.doc_id: r.taken for r in mixed_sizes(docs.repartition(7)).collect() if r.taken}
    assert words == again


def test_many_sources_give_the_same_mix(spark, monkeypatch):
    docs = made_documents(spark)
    held = sorted(map(tuple, mixed_sizes(docs).collect()))
    rows = sorted(map(str, mix_documents(docs).collect()))
    monkeypatch.setattr(mixing, "HELD_CHARS", -1)
    assert sorted(map(tuple, mixed_sizes(docs).collect())) == held
    assert sorted(map(str, mix_documents(docs).collect())) == rows


def test_tables_without_words(spark):
    assert mixed_sizes(documents(spark, ["x"]).limit(0)).collect() == []
    assert [r.taken for r in mixed_sizes(documents(spark, [None, ""])).collect()] == [0, 0]
    assert mix_documents(documents(spark, [None, ""])).collect() == []
