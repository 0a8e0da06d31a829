"""Extract nodes from edges and join node values onto edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from registrum.operators.joins import lookup_join
from registrum.workspace import Stored


def get_distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a ``node`` column."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def with_endpoint_values(edges: Stored, node_values: Stored) -> DataFrame:
    """Inner-join a (node, value) table on both endpoints to add ``src_value`` and ``dst_value``."""
    joined = edges.frame
    for endpoint in ("src", "dst"):
        joined = lookup_join(
            joined,
            node_values.renamed(endpoint, f"{endpoint}_value"),
            [endpoint],
            skew_of=edges,
        )
    return joined
