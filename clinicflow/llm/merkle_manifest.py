"""A signed-off inventory of a dataset: every row is a leaf of a hash tree whose root changes with any row.

Rows of a group are the leaves of the group's own tree, in the order of their ids,
and the groups' roots are the leaves of the tree above.  A row's siblings on the
way up prove, without the other rows, that it belongs to the root.

Trees are climbed in stretches of ``LEVELS`` levels.  Within a stretch, a node stays
in the row of its first leaf, so its sibling lies a fixed number of rows ahead or
behind, where ``lead`` and ``lag`` find it.  No window spans more than a stretch's
leaves, however large the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.operators.changes import number_rows
from clinicflow.session import fresh_dir

LEVELS = 10
STEPS = "array<struct<before:string,after:string>>"
"""The way from a node to its root: what each hash has before and after the node's own digest."""


def digest(*texts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the texts, one after the other."""
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values, each with its length in bytes so that no two rows read alike; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf digest and its siblings lead to."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(steps: Column) -> Column:
    """Digest of a leaf's siblings, from the leaf up."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _climb(nodes: DataFrame) -> DataFrame:
    """Hash ``LEVELS`` levels of the nodes (tree, size, place, node, ...): adds ``steps`` and, in each stretch's first row, ``top``."""
    stretch = Window.partitionBy("tree", F.shiftright("place", LEVELS)).orderBy("place")
    nodes = nodes.withColumn("top", F.col("node"))
    for level in range(LEVELS):
        apart = 1 << level
        is_left = F.shiftright("place", level) % 2 == 0
        has_level = (F.col("size") > apart) & (F.col("place") % apart == 0)
        nodes = nodes.withColumn("ahead", F.lead("top", apart).over(stretch)).withColumn("behind", F.lag("top", apart).over(stretch))
        nodes = nodes.withColumns({
            f"sibling{level}": F.when(has_level, F.coalesce(F.when(is_left, F.col("ahead")).otherwise(F.col("behind")), F.lit(""))),
            "top": F.when(has_level & is_left, digest(F.col("top"), F.coalesce("ahead", F.lit("")))).otherwise(F.col("top"))})
    steps = []
    for level in range(LEVELS):
        # The node above a row at this level lies in the last row before it that has a sibling entry.
        sibling = F.last(f"sibling{level}", ignorenulls=True).over(stretch)
        is_left = F.shiftright("place", level) % 2 == 0
        steps.append(F.when(F.col("size") > (1 << level), F.struct(
            F.when(is_left, F.lit("")).otherwise(sibling).alias("before"), F.when(is_left, sibling).otherwise(F.lit("")).alias("after"))))
    return nodes.withColumn("steps", F.array_compact(F.array(*steps))).drop("ahead", "behind", *[f"sibling{k}" for k in range(LEVELS)])


def _ways_up(nodes: DataFrame, largest: int, folder: str) -> DataFrame:
    """For the nodes (tree, size, place, node, ...) of trees with up to ``largest`` leaves: ``root`` and the ``steps`` to it."""
    if largest <= 1:
        return nodes.withColumn("root", F.col("node")).withColumn("steps", F.array().cast(STEPS))
    _climb(nodes).write.parquet(f"{folder}/{largest}")
    climbed = nodes.sparkSession.read.parquet(f"{folder}/{largest}")
    stretch = F.shiftright("place", LEVELS)
    tops = climbed.where(F.col("place") % (1 << LEVELS) == 0).select(
        "tree", F.shiftright(F.col("size") + (1 << LEVELS) - 1, LEVELS).alias("size"), stretch.alias("place"), F.col("top").alias("node"))
    above = _ways_up(tops, -(-largest >> LEVELS), folder).select(
        "tree", F.col("place").alias("stretch"), "root", F.col("steps").alias("further"))
    return (climbed.drop("top").withColumn("stretch", stretch).join(above, ["tree", "stretch"])
            .withColumn("steps", F.concat("steps", "further")).drop("stretch", "further"))


def manifest(rows: DataFrame, leaf: Column, group: str = "lang", order: str = "doc_id") -> DataFrame:
    """The rows with ``leaf``, ``subroot`` (of their group), ``root`` (of all) and ``steps``, the way from leaf to root.

    Groups and ids ascend with null first; rows that share an id are ordered by their
    digests, so the root depends on the rows alone.  A node without a sibling is
    hashed on its own.  Columns of ``rows`` with one of the four names are replaced.
    An empty table gives an empty result.
    """
    spark, folder = rows.sparkSession, fresh_dir(rows.sparkSession, "manifest")
    kept = [f"`{c}`" for c in rows.columns if c.lower() not in ("leaf", "subroot", "root", "steps")]
    rows.select(F.struct(*kept).alias("row"), rows[group].alias("group"), rows[order].alias("id"), leaf.alias("node")).write.parquet(
        f"{folder}/leaves")
    placed = number_rows(spark.read.parquet(f"{folder}/leaves"), ["group", "id", "node"], "rank")
    placed.select("row", "group", "rank", "node").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")

    placed.groupBy("group").agg(F.min("rank").alias("tree"), F.count("*").alias("size")).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    largest, count = groups.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    leaves = placed.join(groups, placed["group"].eqNullSafe(groups["group"])).select(
        "row", "tree", "size", (F.col("rank") - F.col("tree")).alias("place"), "node")
    within = _ways_up(leaves, largest, f"{folder}/rows")

    subroots = within.where("place = 0").select(F.col("tree").alias("first"), F.col("root").alias("node"))
    subroots = number_rows(subroots, ["first"], "place").withColumn("tree", F.lit(0).cast("long")).withColumn(
        "size", F.lit(count).cast("long"))
    above = _ways_up(subroots, count, f"{folder}/roots").select(
        F.col("first").alias("tree"), F.col("node").alias("subroot"), F.col("root").alias("all"), F.col("steps").alias("further"))
    return within.join(above, "tree").select(
        "row.*", F.col("node").alias("leaf"), "subroot", F.col("all").alias("root"), F.concat("steps", "further").alias("steps"))
