"""Mix sources, languages and topics to target token shares.

Iterative proportional fitting: token weights of the cells (one per combination
of values) are scaled to each dimension's targets in turn until all hold at
once.  Documents are then repeated or sampled as their cell's factor says, up to
a budget of tokens, so a rare cell that must grow does not thin out the others.
The cells are a small aggregate of the corpus but stay a distributed table, since
the number of sources has no bound.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.scratch import Scratch, read

DIMENSIONS = ("source", "lang", "topic")
#: Target shares are the present ones to this power, made to sum to 1: below 1 evens large and small values out.
EVENNESS = {"source": 0.7, "lang": 0.8, "topic": 0.9}
CELLS_A_TASK = 200_000


def form_of(text: Column) -> Column:
    """A topic for corpora that state none: the form of the text."""
    size, lines = F.length(text), F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return F.when(size < 400, "note").when(60 * lines > size, "list").when(size < 4000, "article").otherwise("long read")


def word_count(text: Column) -> Column:
    """Words of a text, the measure of its tokens: changes from white space to a word."""
    for c in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.size(F.array_remove(F.split(text, " "), "")).cast("double")


def fit_weights(cells: DataFrame, evenness: dict[str, float], scratch: Scratch, tolerance: float = 0.001, most_rounds: int = 50) -> DataFrame:
    """``cells`` (dimensions, tokens) with ``weight``, whose share of every value
    of every dimension is within ``tolerance`` of its target.  Targets may
    contradict each other, as for a source that is alone in its language: then
    the last round's weights are returned and a warning says how far they are off.

    Tables of cells get as many partitions as their rows need, however many the
    documents have, so that a round on few cells takes few tasks."""
    total, n_cells = cells.agg(F.sum("tokens"), F.count(F.lit(1))).first()
    total, tasks = total or 1.0, 1 + n_cells // CELLS_A_TASK
    targets = {}
    for dim, power in evenness.items():
        shares = cells.groupBy(dim).agg(F.pow(F.sum("tokens") / total, F.lit(power)).alias("want"))
        scale = total / (shares.agg(F.sum("want")).first()[0] or 1.0)
        targets[dim] = scratch.save(shares.withColumn("want", F.col("want") * scale).coalesce(tasks), f"target-{dim}")
    cells = scratch.save(cells.withColumn("weight", F.col("tokens")).coalesce(tasks), "weights")
    for step in range(most_rounds):
        off = []
        for dim, target in targets.items():
            sums = cells.groupBy(dim).agg(F.sum("weight").alias("have")).coalesce(tasks).join(target, dim).select(dim, (F.col("want") / F.col("have")).alias(f"by_{dim}"))
            cells = cells.join(sums, dim).withColumn("weight", F.col("weight") * F.col(f"by_{dim}"))
            off.append(F.max(F.abs(F.col(f"by_{dim}") - 1)))
        cells = scratch.save(cells.coalesce(tasks), f"weights-{step}")
        worst = cells.agg(F.greatest(*off)).first()[0]
        cells = cells.drop(*[f"by_{dim}" for dim in targets])
        if worst is None or worst <= tolerance:
            break
    else:
        logging.getLogger(__name__).warning("Targets can't all be met together: after %d rounds a share is still off by a factor of %.3f", most_rounds, 1 + worst)
    return cells


def mix_documents(docs: DataFrame, evenness: dict[str, float] | None = None, seed: int = 3, budget: float | None = None) -> DataFrame:
    """``docs`` with tokens, topic, weight, probability, copies and kept.

    The copies of all documents hold about ``budget`` tokens, by default as many
    as ``docs``.  A document whose cell must grow 2.3-fold has two copies, and a
    third with probability 0.3; ``probability`` is that of at least one copy,
    which ``kept`` documents have.

    Takes doc_id, text, source and lang, and topic if there is one; all columns
    pass through and those named like a result are replaced, except topic.  A
    null source, language or topic is a value of its own.  Texts without a word
    have no weight and are never kept.  The choice depends only on doc_id,
    text and ``seed``, so repeated rows share their fate and a rerun samples
    the same rows.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    evenness = evenness or EVENNESS
    text = F.coalesce("text", F.lit(""))
    topic = F.col("topic") if "topic" in docs.columns else form_of(text)
    cell = {dim: F.coalesce((topic if dim == "topic" else F.col(dim)).cast("string"), F.lit("\0")) for dim in evenness}
    named = docs.withColumns({"topic": topic, "tokens": word_count(text), **{f"_{dim}": c for dim, c in cell.items()}})
    cells = scratch.save(named.filter("tokens > 0").groupBy(*[F.col(f"_{dim}").alias(dim) for dim in evenness]).agg(F.sum("tokens").alias("tokens")), "cells")
    weights = fit_weights(cells, evenness, scratch).withColumn("factor", F.col("weight") / F.col("tokens"))
    scale = 1.0 if budget is None else budget / (weights.agg(F.sum("weight")).first()[0] or 1.0)
    factors = weights.select(*[F.col(dim).alias(f"_{dim}") for dim in evenness], "factor")
    wanted = F.when(F.col("tokens") > 0, F.coalesce(F.col("factor") * F.lit(scale), F.lit(0.0))).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.col("doc_id"), text, F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    joined = named.drop("factor").join(factors, [f"_{dim}" for dim in evenness], "left").drop(*[f"_{dim}" for dim in evenness])
    copies = F.floor(wanted) + (draw < wanted - F.floor(wanted)).cast("long")
    return joined.withColumns({"weight": F.coalesce(F.col("factor") * F.col("tokens"), F.lit(0.0)), "probability": F.least(wanted, F.lit(1.0)),
                               "copies": copies, "kept": copies > 0}).drop("factor")


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated weight, probability and copies of every document."""
    docs = read(spark, root, "documents").select("doc_id", "text", "source", "lang")
    return mix_documents(docs).select("doc_id", "source", "lang", "topic", "tokens", "weight", "probability", "copies", "kept")
