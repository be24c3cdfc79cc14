"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the number of edges and converges in a few iterations even for very long chains.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.skew import with_group_aggregates
from ordersieve.sources.files import TempPath
from ordersieve.sources.workspace import materialize, get_shared_folder


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated `node` and its `component`, the smallest node in that component.

    Each step is checkpointed to shared storage, so executor loss recomputes at most one step.
    """
    oriented = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    with TempPath(
        get_shared_folder(edges.sparkSession), "components"
    ) as checkpoint_dir:
        for step in count():
            checkpointed = materialize(
                oriented.distinct(), (checkpoint_dir / f"step-{step}").path
            )
            if _is_star_forest(checkpointed):
                break
            oriented = _small_star(_large_star(checkpointed))
        roots = (
            checkpointed.select("low")
            .distinct()
            .select(F.col("low").alias("high"), "low")
        )
        return materialize(checkpointed.unionByName(roots).toDF("node", "component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("neighbour")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("neighbour")),
    )
    return edges.select(F.inline(both_directions))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    with_min = with_group_aggregates(
        _symmetrize_edges(edges),
        ["node"],
        [F.min("neighbour").alias("smallest")],
        "neighbour",
    )
    return with_min.filter(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("high"), F.least("node", "smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregates(
        edges, ["high"], [F.min("low").alias("smallest")], "low"
    )
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_min.select(new_high.alias("high"), F.col("smallest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()
