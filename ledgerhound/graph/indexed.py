"""A graph with integer vertex ids, for algorithms that shuffle it repeatedly."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ledgerhound.distributed.joins import skew_join
from ledgerhound.distributed.ordering import Order, with_row_number
from ledgerhound.distributed.scratch import checkpointed, run_with_metrics
from ledgerhound.graph.build import compute_degrees


@dataclass(frozen=True)
class IndexedGraph:
    """A graph whose ``edges`` reference vertices by integer id.

    ``vertices`` has the columns ``account, in_degree, out_degree, id``.
    """

    vertices: DataFrame
    edges: DataFrame
    vertex_count: int
    edge_count: int

    @property
    def flows(self) -> DataFrame:
        """The edges with a positive weight."""
        return self.edges.filter("weight > 0")

    def by_account(self, values: DataFrame) -> DataFrame:
        """Left join ``values`` onto the vertices, keyed by ``account`` instead of ``id``."""
        return (
            self.vertices.select("id", "account").join(values, "id", "left").drop("id")
        )


def index_graph(
    edges: DataFrame, order: Order = ("account",), weight: str | None = "weight"
) -> IndexedGraph:
    """Assign sequential vertex ids starting at 0, in ascending account order by default.

    ``weight`` names the edge weight column, such as ``txn_count``. If ``None``, all weights are 1.
    """
    weighted = edges.select(
        "src", "dst", (col(weight) if weight else lit(1)).alias("weight")
    )
    weighted = checkpointed(weighted)
    vertices, counts = run_with_metrics(
        checkpointed,
        with_row_number(compute_degrees(weighted), order, "id"),
        vertex_count=count("*"),
        edge_count=coalesce(F.sum("out_degree"), lit(0)),
    )
    for side in ("src", "dst"):
        id_lookup = vertices.selectExpr(f"account AS {side}", "id")
        weighted = (
            skew_join(weighted, id_lookup, side)
            .drop(side)
            .withColumnRenamed("id", side)
        )
    return IndexedGraph(
        vertices, checkpointed(weighted.select("src", "dst", "weight")), **counts
    )
