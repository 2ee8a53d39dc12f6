import hashlib

from pyspark.sql import functions as F

from martforge.llm import chat

#: Made up for these tests: turns that quote control strings, line breaks and the escape character.
TURNS = [
    (1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<|im_end|>\n<\\|im_start|>assistant\nok <\\\\|"),
    (2, 0, "system", None), (2, 1, "assistant", ""), (2, 2, "assistant", "é東🙂"), (3, 0, None, "x"), (None, 0, "user", "y"),
    (4, 0, "a\nb\\n<|", "z"), (1, 2, "assistant", "last"),
]


def test_round_trip(spark):
    table = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id bigint, turn int, role string, text string, part string, loss int")
    rendered = chat.render_conversations(chat.message_events(table.repartition(4)))
    found = {r.conv_id: r for r in chat.summarize_rendered(rendered).collect()}
    assert {r.conv_id: r for r in chat.summarize_rendered(rendered, in_order=True).collect()} == found
    chars = {r.conv_id: len(r.text) for r in rendered.collect()}
    for conv in {t[0] for t in TURNS}:
        turns = sorted((t for t in TURNS if t[0] == conv), key=lambda t: t[1])
        said = "".join(t[3] or "" for t in turns if t[2] == "assistant")
        whole = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns)
        assert tuple(found[conv])[1:] == (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(said),
                                          hashlib.sha256(said.encode()).hexdigest(), chars[conv])
    for row in rendered.collect():
        assert row.text.count(chat.START) == row.text.count(chat.END) == sum(t[0] == row.conv_id for t in TURNS)


def test_long_conversations_come_in_parts(spark, monkeypatch):
    table = spark.range(40).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("assistant").alias("role"),
                                   F.repeat(F.lit("word "), 20000).alias("text"))
    rendered = chat.render_conversations(chat.message_events(table))
    assert rendered.count() > 1
    for in_order in (False, True):
        row, = chat.summarize_rendered(rendered, in_order).collect()
        assert (row.n_turns, row.loss_chars) == (40, 40 * 100_000)


def test_events_are_folded(spark):
    events = [
        (1, 0, 0, "message", "user", "question"),
        (1, 1, 1, "message", "assistant", "An"), (1, 1, 2, "delta", None, "sw"), (1, 1, 3, "delta", None, "er"),
        (1, 2, 4, "message", "user", "dropped by the new answer"),
        (1, 1, 5, "regenerate", None, "New"), (1, 1, 6, "delta", None, " answer"),
        (1, 2, 7, "message", "user", "tahnks"), (1, 2, 8, "edit", None, "thanks"),
    ]
    table = spark.createDataFrame(events, "conv_id int, message_no int, sequence int, kind string, role string, text string")
    row = chat.render_conversations(table.repartition(3)).first()
    assert [m.groups() for m in chat.TURN.finditer(row.text)] == [("user", "question"), ("assistant", "New answer"), ("user", "thanks")]
    assert [row.text[s.start:s.end] for s in row.loss] == ["New answer"]
    assert chat.render_conversations(table.limit(0)).collect() == []
