"""Connected components of an edge list, computed by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from starcast.storage.scratch import discard, materialize


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return a materialized mapping from each ``node`` to its ``component``, identified by its smallest node id.

    The input is an edge list with two bigint columns. Each iteration merges every node into the minimum
    of itself and its neighbours. A star graph of any size converges in two iterations. Node ids should
    be hashes, so that a chain converges in a number of iterations logarithmic in its length.
    """
    edges_df = materialize(input_edges_df.toDF("one", "other"))
    mappings = []
    while not mappings or not edges_df.isEmpty():
        endpoints_df = edges_df.selectExpr(
            "explode(array(one, other)) AS node", "least(one, other) AS component"
        )
        mappings.append(
            materialize(
                endpoints_df.groupBy("node").agg(F.min("component").alias("component"))
            )
        )
        relabelled_df = relabel(
            relabel(edges_df, "one", mappings[-1]), "other", mappings[-1]
        ).filter("one != other")
        canonical_df = relabelled_df.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        contracted_df = materialize(canonical_df.distinct())
        discard(edges_df)
        edges_df = contracted_df

    # Later mappings are smaller, so composing them in reverse order shuffles the least data.
    composed_df = mappings[-1]
    for mapping_df in reversed(mappings[:-1]):
        composed_df = relabel(mapping_df, "component", composed_df)
    components_df = materialize(composed_df)
    discard(edges_df, *mappings)
    return components_df


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving nodes not in ``components_df`` unchanged."""
    joined_df = df.join(components_df.toDF(column, "relabelled"), column, "left")
    return joined_df.withColumn(column, coalesce("relabelled", column)).select(
        *df.columns
    )
