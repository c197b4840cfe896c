"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.sources.workspace import fresh_dir, written


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has two columns ``a`` and ``b`` of one type; direction, repeats and loops
    do not matter.  Returns ``node, root``, where nodes share a ``root`` exactly
    if a path joins them.

    Every round merges each node into the neighbour that a random order puts
    first.  An order serves two rounds: the first shrinks any graph, long chains and
    stars alike, by a constant share, and the second merges what is left of a star
    whole, as its middle then comes first.  Each round is written to the session's
    shared folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")
    links = written(spark, links.where("a <> b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
                    f"{folder}/links-0")
    members, turn = None, 0
    while not links.isEmpty():
        turn += 1
        order = F.lit((turn + 1) // 2)
        both = links.union(links.select("b", "a"))
        first = both.groupBy(F.col("a").alias("node")).agg(
            F.min(F.struct(F.xxhash64("b", order).alias("order"), F.col("b").alias("to"))).alias("best"))
        own = F.struct(F.xxhash64("node", order).alias("order"), F.col("node").alias("to"))
        moves = written(spark, first.select("node", F.least("best", own)["to"].alias("to")), f"{folder}/moves-{turn}")
        if members is None:
            members = moves.withColumnRenamed("to", "root")
        else:
            members = (members.join(moves.withColumnRenamed("node", "root"), "root", "left")
                       .select("node", F.coalesce("to", "root").alias("root")))
        members = written(spark, members, f"{folder}/members-{turn}")
        links = (links.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b").where("to_a <> to_b")
                 .selectExpr("least(to_a, to_b) AS a", "greatest(to_a, to_b) AS b").distinct())
        links = written(spark, links, f"{folder}/links-{turn}")
    return members if members is not None else links.toDF("node", "root")
