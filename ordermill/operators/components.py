"""Connected components for graphs of any size and diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020): every node merges into the neighbour with the lowest hash. Each iteration removes a constant
fraction of the nodes, even from a long chain. Contraction repeats until no edges remain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join
from ordermill.operators.skew import KeySkewProfile
from ordermill.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``component``, identified by a representative node.

    ``edges`` must have non-null bigint columns ``left`` and ``right``, with no self-loops.
    """
    edges = materialize(edges)
    contractions = []
    while not (contractions and edges.isEmpty()):
        node_mapping = materialize(
            _find_min_hash_neighbours(edges, seed=len(contractions))
        )
        contractions.append(node_mapping)
        edges = materialize(_contract_edges(edges, node_mapping))

    components = contractions.pop().withColumnRenamed("target", "component")
    for node_mapping in reversed(contractions):
        target_components = components.withColumnRenamed("node", "target")
        components = materialize(
            lookup_join(node_mapping, target_components, "target").select(
                "node", F.coalesce("component", "target").alias("component")
            )
        )
    return components


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` with the lowest hash among itself and its neighbours."""

    def hash_node(node_col: str):
        return F.xxhash64(F.lit(seed), node_col)

    min_node = F.when(hash_node("left") < hash_node("right"), F.col("left")).otherwise(
        F.col("right")
    )
    return (
        edges.select(
            F.explode(F.array("left", "right")).alias("node"), min_node.alias("target")
        )
        .groupBy("node")
        .agg(F.min_by("target", hash_node("target")).alias("target"))
    )


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Remap edge endpoints to their merged nodes, dropping self-loops and duplicate edges."""
    remapped_edges = edges
    profile = KeySkewProfile(edges, "left", "right")
    for endpoint in ("left", "right"):
        targets = node_mapping.toDF(endpoint, f"new_{endpoint}")
        remapped_edges = lookup_join(remapped_edges, targets, endpoint, profile=profile)
    endpoints = ("new_left", "new_right")
    return (
        remapped_edges.select(
            F.least(*endpoints).alias("left"), F.greatest(*endpoints).alias("right")
        )
        .filter(F.col("left") != F.col("right"))
        .distinct()
    )
