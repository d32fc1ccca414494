"""Connected components using the small-star/large-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.joins import MaterializedFrame, skew_aware_join, store
from caseloom.runtime.scratch import new_scratch_path
from caseloom.sources.parquet import write_table


def connected_components(edges_df: DataFrame) -> MaterializedFrame:
    """Map each document to its component's minimum ID, given edges from ``doc_id`` to a smaller ``component_id``.

    The document with the minimum ID has no output row. The iteration count is roughly logarithmic in the longest
    path, and the edge count never grows. Each iteration is written to a table rather than checkpointed, so that
    the optimizer has accurate size statistics.
    """
    edges_df = edges_df.select("doc_id", "component_id")
    while True:
        edges_df = write_table(
            edges_df.distinct(), new_scratch_path(edges_df.sparkSession)
        )
        unconverged_nodes = store(_find_unconverged_nodes(edges_df))
        if not unconverged_nodes.size:
            return MaterializedFrame(edges_df, edges_df.count())
        edges_df = _large_star(
            _small_star(edges_df, unconverged_nodes), unconverged_nodes
        )


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes of degree > 1 that have a smaller neighbour, with their minimum neighbour as ``smallest``."""
    return (
        edges_df.selectExpr(
            "stack(2, doc_id, component_id, component_id, bigint(NULL)) AS (doc_id, smaller)"
        )
        .groupBy("doc_id")
        .agg(F.min("smaller").alias("smallest"), F.count("*").alias("degree"))
        .filter("smallest IS NOT NULL AND degree > 1")
        .drop("degree")
    )


def _small_star(edges_df: DataFrame, unconverged_nodes: MaterializedFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    return edges_df.join(unconverged_nodes.lookup, "doc_id", "left").selectExpr(
        "IF(smallest < component_id, component_id, doc_id) AS doc_id",
        "least(smallest, component_id) AS component_id",
    )


def _large_star(edges_df: DataFrame, unconverged_nodes: MaterializedFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that node's minimum neighbour, if that is smaller."""
    min_neighbours = unconverged_nodes._replace(
        rows=unconverged_nodes.rows.withColumnRenamed("doc_id", "component_id")
    )
    joined_df = skew_aware_join(edges_df, min_neighbours, "component_id", "left")
    return joined_df.selectExpr(
        "doc_id", "least(smallest, component_id) AS component_id"
    )
