"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.llm.storage import only_last_stays, saved


_LINKS = 100_000  # that a task writes, or fewer to keep every core busy


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for links ``a``, ``b``.

    Every round hangs each node's neighbours on the smallest node it sees, first
    for larger neighbours and then for smaller ones, until each component is a
    star around its smallest node. A round moves the links twice, to one end and then
    to the other. The links of a node pass through a task one by one, and may spill.
    """
    with only_last_stays(links.sparkSession) as drop_earlier:
        a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        # a row links both a and b to m
        stars = saved(links.select(a, b).where("a != b").distinct().selectExpr("a", "b", "b AS m"), "links")
        tasks = max(links.sparkSession.sparkContext.defaultParallelism, stars.count() // _LINKS)
        node = Window.partitionBy("a")
        changed = True
        while changed:
            down = stars.selectExpr("a", "m AS b").union(stars.where("b != m").selectExpr("b", "m"))
            both = down.union(down.selectExpr("b", "a")).repartition("a").distinct()
            larger = both.withColumn("m", F.least("a", F.min("b").over(node))).where("b > a")
            larger = larger.selectExpr("b AS a", "m AS b", "m != a AS moved")
            stars = saved(larger.withColumn("m", F.min("b").over(node)).coalesce(tasks), "links")
            drop_earlier()
            changed = stars.agg(F.bool_or(F.expr("moved OR b != m"))).first()[0]
        return stars.selectExpr("a AS node", "m AS component").union(stars.selectExpr("m", "m").distinct())
