"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.lineage import stored


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each id in the links (a, b) reaches, as (id, component).

    Every round ties each id's larger neighbours to the smallest id around it,
    and then the id itself with its smaller neighbours. Rounds repeat until
    all ids of a component hang on its smallest one; their number grows with
    the logarithm of a component's size. Minima are taken before the shuffle,
    so an id with very many links costs no task more than its share. Each
    round is written to the shared folder.
    """
    links = stored(_star(_star(links, larger=True), larger=False), "links")
    while True:
        # A star's centre is never the larger end of a link, and each leaf has one link.
        leaves = links.groupBy("a").agg(F.count("*").alias("n"))
        tangled = leaves.where("n > 1").select("a").union(links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi").select("a"))
        if tangled.isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        links = stored(_star(_star(links, larger=True), larger=False), "links")


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link ids to the smallest neighbour of the id they hang on; `a` is the larger id of every link."""
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    if not larger:
        least = ordered.groupBy("a").agg(F.min("b").alias("least"))
        moved = ordered.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.union(least.select("a", F.col("least").alias("b"))).distinct()
    both = ordered.union(ordered.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return ordered.select(F.col("b").alias("a"), F.col("a").alias("leaf")).join(least, "a").select(
        F.col("leaf").alias("a"), F.col("least").alias("b")
    ).distinct()
