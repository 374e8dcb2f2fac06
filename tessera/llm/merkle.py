"""A Merkle tree over a dataset, with a proof for every row.

Rows are the leaves. In every group of rows, eight successive nodes at a time are hashed into one
until one is left, the group's subroot; the subroots make the root in the same way. A row's proof
holds the siblings of every node from it up to the root, so whoever knows the root can check a
single row without the others.

Proofs come from pointer jumping: every node first knows the siblings up to its parent. A join of
the nodes with themselves appends what the node reached so far knows, which doubles the distance
each time, until all reach the root. The leaves, eight times as many as all other nodes, take part
in the last join only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

#: Successive nodes that are hashed into one.
RUN = 8
#: Nodes, each with a proof of a few kilobytes at most, up to which one side of a join goes to all executors.
BROADCAST_NODES = 10_000

_DIGEST = 32
#: The tree over the subroots; other trees have numbers from 0.
_TOP = -1


def digest(text: Column) -> Column:
    """SHA-256 as bytes."""
    return F.unhex(F.sha2(text, 256))


def hex_text(data: Column) -> Column:
    return F.lower(F.hex(data))


def leaf_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, ``:`` and its text, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the tree's root if neither was changed."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(hex_text(step["before"]), hex_text(node), hex_text(step["after"]))))


def siblings_text(proof: Column) -> Column:
    """Hex text of all siblings of a proof, from the leaf up, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(hex_text(step["before"]), hex_text(step["after"]))), "")


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``tree``, ``place`` and ``size``: an ascending number of the group, the row's place in it from 0, its rows.

    Rows are sorted by ranges of (group, order), NULL first, so that no task holds a whole group.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    in_order = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.struct(F.col(group).alias("group"), F.shiftright("at", 33).alias("part"))  # of a group, what one partition holds
    parts = in_order.groupBy(part.alias("key")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("key.group")
    before = F.coalesce(F.sum("n").over(whole.orderBy("key.part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("key", (before - F.col("first")).alias("shift"), F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"))
    return in_order.withColumn("key", part).join(parts, "key").withColumn("place", F.col("at") + F.col("shift")).drop("key", "at", "shift")


def _node(tree: Column, level: Column, place: Column, size: Column) -> Column:
    """Name of a node. The last one of a group's tree is a leaf of the top tree, named by its tree."""
    last = (size == 1) & (tree != _TOP)
    pick = lambda top, own: F.when(last, top).otherwise(own).cast("long")
    return F.struct(pick(F.lit(_TOP), tree).alias("tree"), pick(F.lit(0), level).alias("level"), pick(tree, place).alias("place"))


def _grow(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """(tree, digest) of the last node of every tree over ``leaves`` (tree, place, size, digest), and the runs of every level.

    A run is the node that it is hashed into, with the digests of its members, one after the other.
    """
    left = leaves.agg(F.max("size")).first()[0] or 0
    nodes, done, runs = leaves, leaves.where("size = 1").select("tree", "digest"), []
    while left > 1:
        above = [F.col("tree"), F.expr(f"place div {RUN}").alias("place"), F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size")]
        members = F.expr("listagg(digest) WITHIN GROUP (ORDER BY place)").alias("members")
        nodes = nodes.where("size > 1").groupBy(*above).agg(members).withColumn("digest", digest(hex_text(F.col("members")))).checkpoint()
        name = _node(F.col("tree"), F.lit(len(runs) + 1), F.col("place"), F.col("size"))
        runs.append(nodes.select(name.alias("node"), "tree", F.lit(len(runs) + 1).alias("level"), "place", "members"))
        done = done.union(nodes.where("size = 1").select("tree", "digest"))
        left = -(-left // RUN)
    return done, runs


def _step(members: Column, at: Column) -> Column:
    """The other members of a run than the one at ``at``, as a proof of one step."""
    start = (at * _DIGEST).cast("int")
    before, after = F.substring(members, F.lit(1), start), F.substring(members, start + _DIGEST + 1, F.lit(RUN * _DIGEST))
    return F.array(F.struct(before.alias("before"), after.alias("after")))


def _inner_steps(runs: list[DataFrame]) -> list[DataFrame]:
    """(node, up, proof, subroot) of every member of the runs above the first level: its siblings below its parent ``up``."""
    at = F.explode(F.sequence(F.lit(0), F.expr(f"octet_length(members) div {_DIGEST} - 1"))).alias("at")
    name = F.struct("tree", (F.col("level") - 1).cast("long").alias("level"), (F.col("place") * RUN + F.col("at")).alias("place"))
    return [
        run.select("*", at).select(name.alias("node"), F.col("node").alias("up"), _step(F.col("members"), F.col("at")).alias("proof"), F.lit(None).cast("binary").alias("subroot"))
        for run in runs[1:]
    ]


def _to_the_root(steps: DataFrame) -> DataFrame:
    """Double the distance that every node's proof covers until all reach the root."""
    paths = steps.checkpoint()
    while True:
        wanted = paths.where("up IS NOT NULL").select(F.col("up").alias("node")).distinct()
        next_steps = paths.join(wanted, "node", "left_semi").checkpoint()
        count = next_steps.count()
        if not count:  # only the root is left above
            return paths.drop("up")
        next_steps = next_steps.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("proof").alias("rest"), F.col("subroot").alias("above"))
        joined = paths.join(F.broadcast(next_steps) if count <= BROADCAST_NODES else next_steps, "up", "left")
        proof = F.when(F.col("rest").isNull(), F.col("proof")).otherwise(F.concat("proof", "rest"))
        paths = joined.select("node", F.col("next").alias("up"), proof.alias("proof"), F.coalesce("subroot", "above").alias("subroot")).checkpoint()


def merkle_proofs(df: DataFrame, columns: Sequence[str], group_col: str, order_col: str, keep: Sequence[str | Column]) -> DataFrame:
    """(row, leaf, subroot, root, proof) of every row of ``df``; digests are bytes.

    A leaf is the digest of the row's ``columns``. The leaves of a group ascend by ``order_col``
    (rows that tie there, by digest), and subroots by group; NULL comes first in both and is a group
    of its own. ``row`` is a struct of the columns ``keep``. ``proof`` lists, from the leaf up, the
    siblings ``before`` and ``after`` each node, and ``folded`` recomputes the root from it.
    Repeated rows are leaves of their own. A single row is its own root, with an empty proof. An
    empty table gives no rows. Other columns are not read.
    """
    checkpoint_root(df.sparkSession)
    leaves = df.select(
        F.struct(*keep).alias("row"), F.col(group_col).alias("group"), F.col(order_col).alias("order"), leaf_digest([F.col(c) for c in columns]).alias("digest")
    )
    leaves = numbered(leaves.checkpoint(), "group", "order", "digest")
    subroots, runs = _grow(leaves)
    tops = numbered(subroots.select(F.lit(0).alias("group"), F.col("tree").alias("of"), "digest"), "group", "of").withColumn("tree", F.lit(_TOP).cast("long"))
    root, top_runs = _grow(tops)
    root = root.first()
    root = F.lit(root["digest"] if root else None).cast("binary")

    steps = _inner_steps(runs) + _inner_steps(top_runs)
    top_leaf = _node(F.col("of"), F.lit(0), F.lit(0), F.lit(1)).alias("node")
    if top_runs:
        first = top_runs[0].select(F.col("node").alias("up"), F.col("place").alias("run"), "members")
        placed = tops.join(first, F.expr(f"place div {RUN}") == F.col("run"))
        steps.append(placed.select(top_leaf, "up", _step(F.col("members"), F.col("place") % RUN).alias("proof"), F.col("digest").alias("subroot")))
    else:  # one group: its subroot is the root
        none = F.array().cast("array<struct<before: binary, after: binary>>")
        steps.append(tops.select(top_leaf, F.lit(None).cast("struct<tree: long, level: long, place: long>").alias("up"), none.alias("proof"), F.col("digest").alias("subroot")))
    every = steps[0]
    for some in steps[1:]:
        every = every.union(some)
    paths = _to_the_root(every)

    if runs:
        paths = paths.join(runs[0].select("node", "members"), "node", "left")
    else:
        paths = paths.withColumn("members", F.lit(None).cast("binary"))
    alone = F.col("size") == 1
    node = F.when(alone, _node(F.col("tree"), F.lit(0), F.lit(0), F.lit(1))).otherwise(
        _node(F.col("tree"), F.lit(1), F.expr(f"place div {RUN}"), F.expr(f"(size + {RUN - 1}) div {RUN}"))
    )
    found = leaves.select("row", "digest", "place", "size", node.alias("node")).join(paths, "node")
    proof = F.when(alone, F.col("proof")).otherwise(F.concat(_step(F.col("members"), F.col("place") % RUN), "proof"))
    return found.select("row", F.col("digest").alias("leaf"), "subroot", root.alias("root"), proof.alias("proof"))
