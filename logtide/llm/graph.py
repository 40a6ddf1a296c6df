"""Graph steps that stay distributed: connected components and score propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round a node takes the smallest name among its neighbours, then the
    name that this name has itself, which halves long chains.  Every round is
    written before the next one reads it.
    """
    links = materialize(links.where("a != b").select("a", "b").distinct(), "links")
    edges = links.unionAll(links.select("b", "a"))
    names = materialize(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")), "components")
    while True:
        heard = edges.join(names.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("component").alias("heard"))
        lower = names.join(heard, "a").select("a", "component", F.least("component", "heard").alias("low"))
        known = names.select(F.col("a").alias("low"), F.col("component").alias("of_low"))
        after = materialize(
            lower.join(known, "low").select(
                "a", F.least("low", "of_low").alias("component"), (F.least("low", "of_low") < F.col("component")).alias("changed")
            ),
            "components",
        )
        names = after.select("a", "component")
        if after.where("changed").isEmpty():
            return names.withColumnRenamed("a", "node")


def merge_components(components: DataFrame | None, links: DataFrame) -> DataFrame:
    """``node, component`` after adding ``links(a, b)`` to ``components``, of which only the names are linked anew."""
    if components is None:
        return connected_components(links)
    names = components.select("node", "component")
    for end in ("a", "b"):
        links = links.join(names.withColumnRenamed("node", end), end, "left").select(
            F.coalesce("component", end).alias(end), "b" if end == "a" else "a"
        )
    renamed = connected_components(links).select("node", F.col("component").alias("after"))
    known = names.join(renamed.withColumnRenamed("node", "component"), "component", "left").select(
        "node", F.coalesce("after", "component").alias("component")
    )
    new = renamed.join(names.select("node"), "node", "left_anti").select("node", F.col("after").alias("component"))
    return materialize(known.unionAll(new), "components")


def inherit(edges: DataFrame, seeds: DataFrame, damping: float, rounds: int) -> DataFrame:
    """``node, score``: a node's own seed or, if greater, ``damping`` times the mean score of the nodes it links to.

    The weights of ``edges(src, dst, weight)`` add up to 1 for each ``src``, so a
    score does not depend on how many others link to the same node.
    """
    scores = seeds.select("node", F.col("seed").alias("score"))
    for step in range(1, rounds + 1):
        heard = edges.join(scores.withColumnRenamed("node", "dst"), "dst").groupBy(F.col("src").alias("node"))
        heard = heard.agg((damping * F.sum(F.col("weight") * F.col("score"))).alias("heard"))
        scores = seeds.join(heard, "node", "left").select("node", F.greatest("seed", "heard").alias("score"))
        if step % 5 == 0 or step == rounds:
            scores = materialize(scores, "scores")
    return scores


def propagate(edges: DataFrame, seeds: DataFrame, damping: float, rounds: int) -> DataFrame:
    """Personalised PageRank: ``kind, node, score`` after ``rounds`` steps from ``seeds(kind, node, seed)``.

    ``edges(kind, src, dst, weight)`` pass scores on within their kind; the
    weights of a source add up to 1.  Every fifth round is written, which keeps
    plans short and lost executors cheap.
    """
    scores = seeds.select("kind", "node", F.col("seed").alias("score"))
    for step in range(1, rounds + 1):
        passed = edges.join(scores.withColumnRenamed("node", "src"), ["kind", "src"]).select(
            "kind", F.col("dst").alias("node"), (damping * F.col("weight") * F.col("score")).alias("part")
        )
        started = seeds.select("kind", "node", ((1 - damping) * F.col("seed")).alias("part"))
        scores = passed.unionAll(started).groupBy("kind", "node").agg(F.sum("part").alias("score"))
        if step % 5 == 0 or step == rounds:
            scores = materialize(scores, "scores")
    return scores
