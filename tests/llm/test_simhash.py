import random
import tracemalloc

import numpy as np
import pytest
import xxhash

from martforge.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, golay_decoder, near_duplicate_groups
from tests.llm.rows import ODD_TEXTS, documents, sentence


def plain_fingerprint(text, width=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints):
    """Smallest id reachable over links of at most two bits, by comparing all pairs."""
    roots = list(range(len(fingerprints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(fingerprints):
            for j, b in enumerate(fingerprints):
                if (a ^ b).bit_count() <= 2 and roots[j] < roots[i]:
                    roots[i], changed = roots[j], True
    return roots


def texts():
    draw = random.Random(1)
    long = [sentence(draw, 400) for _ in range(6)]
    near = [t + " " + sentence(draw, 1) for t in long for _ in range(4)]
    return ODD_TEXTS + long + near + long[:3] + [long[0].upper()]


def test_groups_match_all_pairs(spark):
    rows = texts()
    found = {r.doc_id: r for r in near_duplicate_groups(documents(spark, rows)).collect()}
    prints = [plain_fingerprint(t) for t in rows]
    assert [found[i].fingerprint for i in range(len(rows))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(rows))] == plain_groups(prints)


def test_long_text_counts_every_shingle():
    text = sentence(random.Random(5), 3000)
    assert fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_every_word_is_near_one_code_word():
    assert np.bincount(golay_decoder()).tolist() == [1 << 11] * (1 << 12)


@pytest.mark.parametrize("crowd", [3, 300])
def test_links_connect_all_close_fingerprints(spark, crowd):
    draw = random.Random(crowd)
    centre = draw.getrandbits(64)
    values = {centre}
    while len(values) < crowd:
        values.add(centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp bigint")).collect()
    unsigned = [v % (1 << 64) for v in values]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in links)
    place, roots = {v: i for i, v in enumerate(values)}, list(range(len(values)))
    for _ in values:
        for a, b in links:
            roots[place[a]] = roots[place[b]] = min(roots[place[a]], roots[place[b]])
    assert roots == plain_groups(unsigned)


def test_one_document_of_each_group_stays(spark):
    rows = texts()
    docs = documents(spark, rows)
    docs = docs.unionByName(docs.where("doc_id = 10"))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    roots = plain_groups([plain_fingerprint(t) for t in rows])
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots))


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, ["x"]).limit(0)).collect() == []


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    draw = random.Random(8)
    texts = [t or "" for t in ODD_TEXTS] + [sentence(draw, n) for n in (2, 3, 4, 5, 200)]
    whole = [fingerprint(t.encode(), 3) for t in texts]
    assert whole == [plain_fingerprint(t) for t in texts]
    for size in (1, 7, 64):
        monkeypatch.setattr("martforge.llm.simhash.PIECE_BYTES", size)
        assert [fingerprint(t.encode(), 3) for t in texts] == whole
    monkeypatch.undo()
    long = sentence(draw, 50_000).encode() * 80
    tracemalloc.start()
    fingerprint(long, 3)
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(long) > 20_000_000 and held < 200_000_000
