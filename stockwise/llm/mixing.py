"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic. The tokens to keep in each
cell start from what the cell holds and are scaled, one dimension after the other,
until the totals of every source, language and topic reach their targets. A document
is then kept with the probability that its cell needs. All steps are DataFrame
functions; only the cells, not the documents, take part in the fitting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.llm.tables import read_table, stored

DIMENSIONS = ("source", "lang", "topic")
NONE = "(none)"
# Marks of each topic, in lower case. The topic with most different marks in a text wins, the first one on a tie.
TOPICS: Mapping[str, Sequence[str]] = {
    "legal": ("license", "copyright", "agreement", "terms of"),
    "accounts": ("token =", "password", "login", "e-mail"),
    "commerce": ("price", "discount", "cheap", "buy now"),
}
OTHER_TOPIC = "general"
# Shares of the data's own token totals are tempered: large sources give way to small ones.
TEMPER = 0.8
KEEP = 0.7
TOLERANCE = 1e-3
ROUNDS_PER_STEP, MAX_STEPS = 3, 8
# A document's place in the draw comes from this many hash values.
DRAWS = 1 << 40


def topic_of(lowered: str, topics: Mapping[str, Sequence[str]] = TOPICS) -> Column:
    """Topic of a text in lower case, by the marks that occur in it."""
    counts = [sum((F.col(lowered).contains(mark).cast("int") for mark in marks), F.lit(0)) for marks in topics.values()]
    most = F.greatest(F.lit(0), *counts)
    choice = F.when(most == 0, OTHER_TOPIC)
    for name, count in zip(topics, counts, strict=True):
        choice = choice.when(count == most, name)
    return choice


def token_estimate(text: str) -> Column:
    """Tokens of a text, taken as one for each four bytes; null counts as empty."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)


def tempered_targets(cells: DataFrame, dimension: str, temper: float = TEMPER) -> DataFrame:
    """``(value, target)`` for one dimension: each value's tokens to the power ``temper``."""
    return cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(temper)).alias("target"))


def _level(share: DataFrame, budget: float) -> float:
    """Tokens for each unit of ``target`` at which all values of a dimension, none above ``held``, add up to the budget."""
    level = 0.0
    while True:
        full = F.col("held") <= F.col("target") * F.lit(level)
        given, open_targets = share.agg(F.sum(F.when(full, F.col("held"))), F.sum(F.when(~full, F.col("target")))).first()
        if not open_targets:
            return level
        raised = (budget - (given or 0.0)) / open_targets
        if raised <= level * (1 + 1e-9):
            return level
        level = raised


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], keep: float = KEEP) -> DataFrame:
    """Add ``wanted``, the tokens to keep, to cells that hold ``tokens``.

    ``targets`` has a table ``(value, target)`` for each dimension; targets are weights
    of any scale, and values without one get nothing. ``keep`` is the share of all tokens
    to keep. Where a value holds less than its target, the others of its dimension share the
    rest. No cell can give more than it holds, so the totals come as near as the data allow.
    """
    budget = (cells.agg(F.sum("tokens")).first()[0] or 0) * keep
    for name, target in targets.items():
        held = cells.groupBy(F.col(name).alias("value")).agg(F.sum("tokens").cast("double").alias("held"))
        share = stored(target.join(held, "value").select("value", F.col("target").cast("double").alias("target"), "held"), "targets")
        want = F.least("held", F.col("target") * F.lit(_level(share, float(budget))))
        share = share.select(F.col("value").alias(name), want.alias(f"want_{name}"))
        cells = cells.join(share, name, "left").fillna(0.0, [f"want_{name}"])
    cells = cells.withColumn("wanted", F.col("tokens") * F.lit(float(keep)))
    for _ in range(MAX_STEPS):
        cells = cells.withColumn("before", F.col("wanted"))
        for name in [*targets] * ROUNDS_PER_STEP:
            now = F.sum("wanted").over(Window.partitionBy(name))
            scaled = F.col("wanted") * F.try_divide(F.col(f"want_{name}"), now)
            cells = cells.withColumn("wanted", F.least(F.col("tokens").cast("double"), F.coalesce(scaled, F.lit(0.0))))
        cells = stored(cells, "cells")
        moved = cells.agg(F.sum(F.abs(F.col("wanted") - F.col("before")))).first()[0] or 0.0
        if moved <= TOLERANCE * budget:
            break
    return cells.drop("before", *(f"want_{name}" for name in targets))


def described(docs: DataFrame) -> DataFrame:
    """Add the columns that place a document in a cell: ``mix_source, mix_lang, mix_topic, mix_tokens``."""
    return docs.withColumn("mix_text", F.coalesce(F.lower("text"), F.lit(""))).withColumns({
        "mix_source": F.coalesce("source", F.lit(NONE)), "mix_lang": F.coalesce("lang", F.lit(NONE)),
        "mix_topic": topic_of("mix_text"), "mix_tokens": token_estimate("text"),
    }).drop("mix_text")


def drawn(rows: DataFrame, targets: Mapping[str, DataFrame] | None = None, keep: float = KEEP, seed: int = 0) -> DataFrame:
    """Add ``probability`` and ``sampled`` to rows made by ``described``.

    The draw is a hash of id and seed, so the same documents are chosen on every run.
    Rows repeating an id share its draw; null ids are drawn as one id. Null sources and
    languages form values of their own. A cell without tokens is kept whole.
    """
    names = {f"mix_{d}": d for d in DIMENSIONS}
    cells = rows.groupBy(*(F.col(k).alias(v) for k, v in names.items())).agg(F.sum("mix_tokens").alias("tokens"))
    cells = stored(cells, "cells")
    raked = rake(cells, targets or {d: tempered_targets(cells, d) for d in DIMENSIONS}, keep)
    chance = raked.select(
        *(F.col(v).alias(k) for k, v in names.items()),
        F.coalesce(F.try_divide("wanted", "tokens"), F.lit(1.0)).alias("probability"),
    )
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(DRAWS)) / F.lit(DRAWS)
    return rows.join(chance, list(names)).withColumn("sampled", draw < F.col("probability"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its cell, token count, probability of being kept, and whether it is."""
    rows = described(read_table(spark, source_dir, "documents"))
    rows = stored(rows.select("doc_id", *(f"mix_{d}" for d in DIMENSIONS), "mix_tokens"), "described")
    return drawn(rows).select(
        "doc_id", *(F.col(f"mix_{d}").alias(d) for d in DIMENSIONS), F.col("mix_tokens").alias("tokens"), "probability", "sampled"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix keeps, with all their columns, whatever those are called."""
    rows = described(docs.select(F.struct("*").alias("document"), "doc_id", "text", "source", "lang"))
    return drawn(rows.drop("text", "source", "lang")).filter("sampled").select("document.*")
