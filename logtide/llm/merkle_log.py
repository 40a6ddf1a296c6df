"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

The rows of a group are the leaves of a tree in which every ``FANOUT`` consecutive
nodes, the last of them perhaps fewer, are hashed into their parent until one is left.
Builders work side by side on aligned runs of ``FANOUT ** HEIGHT`` nodes.  Each appends
the nodes of its subtree to its own part of the log in postorder, the order in which
they are completed.  In this order a node's place follows from the sizes of the
subtrees before it, so its siblings are read from the log without any index.  The tops
of the subtrees are the leaves of the next, far smaller, round of builders.

A row's proof holds, level by level, the siblings on its way to the root.  Hashing them
with a row's digest gives the root only if the row is the one that was recorded.

Defined results: an empty table has no groups and no root; a lone node is its own
root; leaves with equal order keys stand in the order of their digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.session import materialize

FANOUT = 8
HEIGHT = 4  # levels that one builder completes
RUN = FANOUT**HEIGHT
SIZE = 32  # bytes of a digest


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 (hex) of a row: of each value its UTF-8 length, a colon and the value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def levels_above(n: int) -> int:
    """How many times ``n`` nodes are hashed in runs before one is left."""
    height = 0
    while n > 1:
        n, height = -(-n // FANOUT), height + 1
    return height


def postorder(level: int, index: np.ndarray | int, n: int) -> np.ndarray | int:
    """Places of nodes in the log of a subtree with ``n`` leaves; ``index`` counts a level's nodes from 0.

    Before a leaf stand the leaves left of it and one node for each run that these fill
    on any level.  A node is completed ``level`` steps after its last leaf.
    """
    last = np.minimum((np.asarray(index) + 1) * FANOUT**level, n) - 1
    return sum(last // FANOUT**k for k in range(HEIGHT + 1)) + level


def build_subtree(leaves: list[bytes], height: int) -> bytes:
    """The log of one builder: all nodes over ``leaves`` up to ``height`` levels, in postorder."""
    n, nodes = len(leaves), leaves
    log = np.empty((int(postorder(height, 0, n)) + 1, SIZE), np.uint8)
    for level in range(height + 1):
        log[postorder(level, np.arange(len(nodes)), n)] = np.frombuffer(b"".join(nodes), np.uint8).reshape(-1, SIZE)
        nodes = [
            sha256(b"".join(nodes[i : i + FANOUT]).hex().encode()).digest() for i in range(0, len(nodes), FANOUT)
        ]
    return log.tobytes()


Step = tuple[bytes, bytes]  # a level of a proof: the digests left and right of the node, as hex text


def proofs(log: bytes, n: int, height: int, above: list[Step]) -> list[list[Step]]:
    """For each of the ``n`` leaves of a builder's log its siblings up to the builder's top, then ``above``."""

    def text(level: int, first: int, end: int) -> bytes:
        places = postorder(level, np.arange(first, end), n).tolist()
        return b"".join(log[p * SIZE : (p + 1) * SIZE] for p in places).hex().encode()

    found = [above]
    for level in range(height - 1, -1, -1):
        count = -(-n // FANOUT**level)
        runs = [(first, text(level, first, min(first + FANOUT, count))) for first in range(0, count, FANOUT)]
        found = [
            [(run[: (i - first) * 2 * SIZE], run[(i - first + 1) * 2 * SIZE :]), *found[first // FANOUT]]
            for first, run in runs
            for i in range(first, min(first + FANOUT, count))
        ]
    return found


def fold(digest: bytes, proof: list[Step]) -> bytes:
    """The root (hex) that a leaf with this digest (hex) leads to."""
    for left, right in proof:
        digest = sha256(left + digest + right).hexdigest().encode()
    return digest


def number_leaves(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``i``, a leaf's place among those of its ``node_group`` sorted by ``order`` and ``leaf``, and their number ``n``.

    The leaves are cut into ranges that are counted side by side; only the counts
    of the ranges are added up per group.
    """
    keys = ["node_group", *order, "leaf"]
    ranged = materialize(leaves.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()), "manifest-ranges")
    counts = ranged.groupBy("node_group", "part").agg(F.count("*").alias("inside"))
    by_group = Window.partitionBy("node_group")
    counts = counts.select(
        "node_group",
        "part",
        (F.sum("inside").over(by_group.orderBy("part")) - F.col("inside")).alias("before"),
        F.sum("inside").over(by_group).alias("n"),
    )
    place = F.row_number().over(Window.partitionBy("node_group", "part").orderBy(*order, "leaf"))
    numbered = ranged.withColumn("i", place.cast("bigint") - 1).join(counts, ["node_group", "part"])
    return numbered.withColumn("i", F.col("i") + F.col("before")).drop("part", "before")


def _builders(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """``node_group, run, n, height, log`` and arrays of the ``carried`` columns, one row per builder.

    ``nodes(node_group, i, n, leaf)`` are numbered per group; ``n`` is their number in the group.
    """
    in_run = nodes.withColumn("run", F.floor(F.col("i") / RUN))
    gathered = in_run.groupBy("node_group", "run", "n").agg(
        F.array_sort(F.collect_list(F.struct("i", F.unhex("leaf").alias("leaf"), *carried))).alias("nodes")
    )
    runs = gathered.select("node_group", "run", "n", F.col("nodes.leaf").alias("leaf"), *[F.col(f"nodes.{c}").alias(c) for c in carried])

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heights = [min(HEIGHT, levels_above(n)) for n in batch["n"].to_pylist()]
            logs = [build_subtree(x.as_py(), h) for x, h in zip(batch["leaf"], heights, strict=True)]
            columns = {c: batch[c] for c in ("node_group", "run", "n", *carried)}
            columns |= {"height": pa.array(heights, pa.int32()), "log": pa.array(logs, pa.binary())}
            yield pa.RecordBatch.from_pydict(columns)

    types = {f.name: f.dataType.simpleString() for f in runs.schema}
    schema = ", ".join(f"{c} {types[c]}" for c in ("node_group", "run", "n", *carried))
    return runs.mapInArrow(built, f"{schema}, height int, log binary")


def build_log(leaves: DataFrame, carried: list[str]) -> list[DataFrame]:
    """The parts of the log by rounds of builders, the last of which has one builder per group.

    ``leaves(node_group, i, n, leaf)`` come from ``number_leaves``; the ``carried``
    columns are kept beside their leaves in the first round.
    """
    rounds = [materialize(_builders(leaves, carried), "manifest-log")]
    while not (above := rounds[-1].where(F.col("n") > RUN)).isEmpty():
        rounds.append(materialize(_builders(_tops(above), []), "manifest-log"))
    return rounds


def _last_node() -> Column:
    return F.lower(F.hex(F.substring("log", -SIZE, SIZE)))


def _tops(log: DataFrame) -> DataFrame:
    """The last node of every builder as a leaf of the next round."""
    return log.select("node_group", F.col("run").alias("i"), F.ceil(F.col("n") / RUN).alias("n"), _last_node().alias("leaf"))


def group_roots(rounds: list[DataFrame]) -> DataFrame:
    """``node_group, root`` (hex) of every group."""
    found = [log.where(F.col("n") <= RUN).select("node_group", _last_node().alias("root")) for log in rounds]
    roots = found[0]
    for more in found[1:]:
        roots = roots.unionAll(more)
    return roots


PROOF = "array<struct<left: binary, right: binary>>"
PROOF_TYPE = pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())]))


def leaf_proofs(log: DataFrame, above: DataFrame) -> DataFrame:
    """``node_group, run, above``: the proof of every leaf of these builders; ``run`` is the leaf's number in its group.

    ``above`` has, in the same columns, what the proofs of each builder go on with.
    """

    def lowered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["run"] * RUN
                n = min(RUN, row["n"] - first)
                found = proofs(row["log"], n, row["height"], _steps(row["above"]))
                columns = {
                    "node_group": pa.array([row["node_group"]] * n, pa.int64()),
                    "run": pa.array(range(first, first + n), pa.int64()),
                    "above": pa.array([[{"left": a, "right": b} for a, b in p] for p in found], PROOF_TYPE),
                }
                yield pa.RecordBatch.from_pydict(columns)

    joined = log.select("node_group", "run", "n", "height", "log").join(above, ["node_group", "run"])
    return joined.mapInArrow(lowered, f"node_group bigint, run bigint, above {PROOF}")


def _steps(packed: list[dict[str, bytes]]) -> list[Step]:
    return [(s["left"], s["right"]) for s in packed]


def proofs_above(rounds: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``node_group, run, above``: what the proofs of each builder of the first round go on with.

    ``roots(node_group, above)`` gives the steps beyond the root of a group.
    """
    above = roots.select("node_group", F.lit(0).cast("bigint").alias("run"), "above")
    for log in reversed(rounds[1:]):
        # a group without a builder in this round keeps what stands beyond its root
        other = above.join(log.select("node_group", "run"), ["node_group", "run"], "left_anti")
        above = materialize(leaf_proofs(log, above).unionByName(other), "manifest-proofs")
    return above


def verify(docs: DataFrame, digest: Column, claimed: Column) -> DataFrame:
    """Record ``docs(doc_id, lang, ...)`` by ``digest`` and check ``claimed`` digests (null: the same) against the manifest.

    Each language has a tree of its documents by id, and the roots of the
    languages, sorted with the missing one first, have a tree of their own.
    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``;
    ``folded_root`` is where the proof leads from the claimed digest.
    """
    leaves = materialize(docs.select("doc_id", "lang", digest.alias("leaf"), claimed.alias("claim")), "manifest-leaves")
    places = F.row_number().over(Window.orderBy("lang")).cast("bigint")  # over one row per language
    names = materialize(leaves.select("lang").distinct().select("lang", places.alias("node_group")), "manifest-groups")
    named = leaves.join(names, leaves["lang"].eqNullSafe(names["lang"]))
    named = named.select("node_group", "doc_id", "leaf", F.coalesce("claim", "leaf").alias("claim"))
    rounds = build_log(number_leaves(named, ["doc_id"]), ["doc_id", "claim"])
    subroots = materialize(group_roots(rounds), "manifest-roots")

    tops = subroots.select(
        F.lit(0).cast("bigint").alias("node_group"),
        (F.col("node_group") - 1).alias("i"),
        F.lit(subroots.count()).cast("bigint").alias("n"),
        F.col("root").alias("leaf"),
    )
    top_rounds = build_log(tops, [])
    top = group_roots(top_rounds).first()
    beyond = docs.sparkSession.range(1).select(F.col("id").alias("node_group"), F.array().cast(PROOF).alias("above"))
    of_groups = leaf_proofs(top_rounds[0], proofs_above(top_rounds, beyond)).select((F.col("run") + 1).alias("node_group"), "above")
    above = proofs_above(rounds, materialize(of_groups, "manifest-proofs"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                group, log, height, steps, claims = (batch[c][row].as_py() for c in ("node_group", "log", "height", "above", "claim"))
                n = len(claims)
                paths = proofs(log, n, height, _steps(steps))
                places = postorder(0, np.arange(n), n).tolist()
                columns = {
                    "node_group": pa.array([group] * n, pa.int64()),
                    "doc_id": batch["doc_id"][row].values,
                    "leaf": pa.array([log[p * SIZE : (p + 1) * SIZE].hex() for p in places]),
                    "proof_sha256": pa.array([sha256(b"".join(a + b for a, b in p)).hexdigest() for p in paths]),
                    "folded_root": pa.array([fold(c.encode(), p).decode() for c, p in zip(claims, paths, strict=True)]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"node_group bigint, doc_id {id_type}, leaf string, proof_sha256 string, folded_root string"
    found = rounds[0].join(above, ["node_group", "run"]).mapInArrow(checked, schema)
    root = F.lit(None if top is None else top["root"]).cast("string")
    return found.join(subroots.withColumnRenamed("root", "subroot"), "node_group").select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
