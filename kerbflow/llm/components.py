"""Connected components over numeric node ids, using hooking and pointer jumping.

Components are stored as a table of ``node`` and ``root``, its smallest reachable node. Roots and
isolated nodes have no row. Every two iterations at least halve the number of components left to
merge, and a star graph of any size is resolved by an aggregation, never within a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from kerbflow.llm.tables import materialize


def merge_components(edges: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Merge the existing components in ``roots`` along materialized ``edges`` (``a``, ``b``)."""
    if roots is None:
        roots = edges.select(col("a").alias("node"), col("b").alias("root")).limit(0)
    while True:
        root_edges = with_component_root(
            with_component_root(edges.select("a", "b"), roots, "a", "a"),
            roots,
            "b",
            "b",
        )
        cross_edges = root_edges.filter("a != b").groupBy(
            greatest("a", "b").alias("node")
        )
        new_parents = materialize(cross_edges.agg(F.min(least("a", "b")).alias("root")))
        if not new_parents.count():
            return roots
        roots = _compress_paths(roots.unionByName(new_parents))


def with_component_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component root of the node in ``node_col``."""
    root_lookup = roots.select(col("node").alias(node_col), col("root").alias("_root"))
    return (
        df.join(root_lookup, node_col, "left")
        .withColumn(output_col, coalesce("_root", node_col))
        .drop("_root")
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Replace each node's parent with its grandparent until every node points to a root."""
    while True:
        previous = parents.withColumn("parent", col("root"))
        updated = materialize(with_component_root(previous, parents, "parent", "root"))
        parents = updated.select("node", "root")
        if not updated.filter("root != parent").count():
            return parents
