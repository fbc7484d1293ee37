"""Connected components of a graph given as an edge table.

Edges are rewired towards the smallest node of each neighbourhood in alternating
"large star" and "small star" steps, which turns every component into a star
around its smallest node.  The number of steps grows with the logarithm of the
component size, not with its diameter, so long chains end as fast as dense
groups.  Every step is a partial aggregate and a join; the edge table is
checkpointed after each pair of steps so lineage stays short and a lost executor
costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ensure_checkpoint_dir(df: DataFrame, checkpoint_dir: str | None = None) -> None:
    """Use the cluster's ``spark.checkpoint.dir``; an explicit folder only where none is set."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
        target = conf_dir or checkpoint_dir
        if not target:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for iterative jobs")
        sc.setCheckpointDir(target)


def kept_rows(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, for plans that read them several times."""
    ensure_checkpoint_dir(df)
    return df.checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every greater neighbour of a node on the smallest node around it."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    return (
        both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them (``u > v`` in every edge)."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def component_labels(edges: DataFrame, src: str, dst: str, checkpoint_dir: str | None = None) -> DataFrame:
    """``node, component``: the smallest node reachable from each node that has an edge to another node.

    Edges are undirected; NULL ends, self-links and repeated edges are ignored.
    Nodes without a link to another node have no row.
    """
    ensure_checkpoint_dir(edges, checkpoint_dir)
    now = (
        edges.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
        .distinct()
        .checkpoint()
    )
    seen = _digest(now)
    while seen[0]:
        now = _small_star(_large_star(now)).checkpoint()
        last, seen = seen, _digest(now)
        if last == seen:
            break
    hubs = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(hubs)


def connected_components(edges: DataFrame, node: str, link: str, checkpoint_dir: str | None = None) -> DataFrame:
    """``node, ring_id`` for nodes that share link values (a role's devices, say).

    ``ring_id`` is the smallest node of the component; a node that shares no link
    value with another node is its own component.
    """
    known = edges.select(node, link).dropna().distinct()
    least = known.groupBy(link).agg(F.min(node).alias("_least"))
    labels = component_labels(known.join(least, link), node, "_least", checkpoint_dir)
    nodes = known.select(node).distinct()
    joined = nodes.join(labels.withColumnRenamed("node", node), node, "left")
    return joined.select(node, F.coalesce("component", node).alias("ring_id"))
