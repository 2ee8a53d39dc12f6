"""Mixing documents of many sources to target weights, by weighted fair queueing.

Each source is a queue of its documents in a shuffled order that repeats for a
number of passes. A document's virtual finish time is the number of words its
source has sent by then, divided by the source's target. Sorting all documents
by that time serves every source at its own rate, and cutting the line at the
total budget leaves each source near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.shared import durable, running_totals

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: A table with a row per source of up to this size, in characters, is held by every task.
HELD_CHARS = 4 << 20
#: Tasks that share the documents of one source where that table is larger.
SOURCE_PARTS = 64


def join_sources(rows: DataFrame, sources: DataFrame, draw: Column) -> DataFrame:
    """``rows`` with the columns of their source, which ``sources`` calls ``name``.

    One source may own most rows, so they are never gathered by source alone:
    a small table of sources goes to the rows, a large one is repeated for each
    part of a source, and ``draw`` says which part a row is in.
    """
    same = F.col("source").eqNullSafe(F.col("name"))
    chars = sources.agg(F.sum(F.coalesce(F.length("name"), F.lit(0)) + 100)).first()[0] or 0
    if chars <= HELD_CHARS:
        return rows.join(F.broadcast(sources), same)
    parts = sources.withColumn("source_part", F.explode(F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1))))
    dealt = rows.withColumn("row_part", F.pmod(draw, F.lit(SOURCE_PARTS)).cast("int"))
    return dealt.join(parts, same & (F.col("row_part") == F.col("source_part"))).drop("row_part", "source_part")


def source_targets(sizes: DataFrame, budget: float, passes: int, weights: tuple[int, ...]) -> DataFrame:
    """``source``, ``source_size`` and ``target`` per source of ``sizes`` (columns ``source`` and ``size``).

    Sources take ``weights`` in turn, in code point order with null last, and
    share ``budget`` words. No target exceeds ``passes`` times its source; what
    that leaves over goes to the others by weight. Filling the sources in the
    order in which they reach their limit, the words per unit of weight rise
    until the last limited source and fall from there, so the largest rate met
    is the final one.
    """
    order = [F.col("source").isNull(), F.col("source")]
    placed = running_totals(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), order, {"place": F.lit(1)})
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    weighted = placed.select("source", "source_size", turn.alias("weight"),
                             (F.col("source_size") * passes).alias("limit"),
                             (F.col("source_size") * passes / turn).alias("reach"))
    all_weights = weighted.agg(F.sum("weight")).first()[0] or 0
    filled = running_totals(weighted, [F.col("reach")], {"filled": F.col("limit"), "served": F.col("weight")})
    level = filled.groupBy("reach").agg((F.max("filled") - F.sum("limit")).alias("filled"),
                                        (F.max("served") - F.sum("weight")).alias("served"))
    rate = level.agg(F.max((F.lit(budget) - F.col("filled")) / (F.lit(all_weights) - F.col("served")))).first()[0] or 0.0
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.lit(float(rate)))
    return weighted.select("source", "source_size", target.alias("target"))


def mixing_plan(docs: DataFrame, budget_share: float = 1.5, passes: int = 2, weights: tuple[int, ...] = WEIGHTS,
                seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Sized documents, and for each source the place where the mix cuts its queue.

    The first table has ``doc_id``, ``source``, ``size`` (words) and ``draw``,
    the place in the shuffled queue, which depends on the id and ``seed``
    alone. The second has ``source``, ``source_size``, ``target`` and ``last``,
    the pass and draw of the last document taken, null where none is. Rows that
    share an id, or have none, are taken together.
    """
    sizes = durable(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        queue_draw(F.col("doc_id"), seed).alias("draw")))
    budget = float(sizes.agg(F.sum("size")).first()[0] or 0) * budget_share
    targets = durable(source_targets(sizes, budget, passes, weights))

    order = [F.col("source").isNull(), F.col("source")]
    queued = running_totals(sizes.where("size > 0").groupBy("source", "draw").agg(F.sum("size").alias("size")),
                            [*order, F.col("draw")], {"sent": F.col("size")})
    starts = queued.groupBy(F.col("source").alias("name")).agg(F.min(F.col("sent") - F.col("size")).alias("start"))
    rates = durable(starts.join(targets, F.col("name").eqNullSafe(F.col("source"))).select("name", "start", "source_size", "target"))
    finish = (F.col("pass_no") * F.col("source_size") + F.col("sent") - F.col("start")) / F.col("target")
    timed = join_sources(queued, rates, F.col("draw")).withColumn(
        "pass_no", F.explode(F.sequence(F.lit(0), F.lit(passes - 1)))).select(
        "source", "draw", "size", "pass_no", finish.alias("finish"))
    line = running_totals(timed, [F.col("finish"), *order], {"total": F.col("size")})
    last = line.where(F.col("total") <= budget).groupBy(F.col("source").alias("name")).agg(
        F.max(F.struct("pass_no", "draw")).alias("last"))
    cuts = targets.join(last, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    return sizes, durable(cuts)


def queue_draw(doc_id, seed: int):
    """Place of a document in its source's shuffled queue."""
    return F.xxhash64(F.lit(seed), doc_id)


def times_taken(draw, last):
    """How many passes of the queue reach a document before the cut."""
    return F.coalesce(last["pass_no"] + (draw <= last["draw"]).cast("int"), F.lit(0))


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words.

    Texts that are null or hold no words have size 0 and are never taken.
    Documents without a source form a source of their own. Options are those
    of ``mixing_plan``.
    """
    sizes, cuts = mixing_plan(docs, **options)
    cuts = cuts.withColumnRenamed("source", "name")
    return join_sources(sizes, cuts, F.col("draw")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * times_taken(F.col("draw"), F.col("last"))).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, columns unchanged, each as often as the mix takes it.

    Documents without words are left out; every other row follows ``mixing_plan``.
    """
    _, cuts = mixing_plan(docs, seed=seed, **options)
    cuts = cuts.where("last IS NOT NULL").select(F.col("source").alias("name"), "last")
    whole = docs.where(F.col("text").rlike(WORD)).select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "source", queue_draw(F.col("doc_id"), seed).alias("draw"))
    taken = join_sources(whole, cuts, F.col("draw"))
    times = times_taken(F.col("draw"), F.col("last"))
    copies = F.when(times > 0, F.sequence(F.lit(1), times))
    return taken.withColumn("copy", F.explode(copies)).select("doc.*")
