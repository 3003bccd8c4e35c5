"""Mix documents of many sources to target weights.

Sources form a tree, such as domain, language, source. Its weights divide a
token budget from the root down. A node that has less text than its share takes
all it has; its siblings share the rest by weight, and only what all siblings
together cannot take goes back to the level above. Each leaf then fills its
budget from shuffled passes over its documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recengine.llm.common import stored, table

SLICES = 12  # bits of the shuffle order that divide a leaf's documents
FEW_LEAVES = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def _share(children: DataFrame, parent: list[str]) -> DataFrame:
    """Divide each parent's ``budget`` among its children by ``weight``, none of
    them getting more than its ``most``. Adds ``own``, the child's budget.

    In the order of most / weight, the children that get all they have come first.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("most") / F.col("weight"), *children.columns)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    group = Window.partitionBy(*parent)
    level = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (children.withColumn("level", level)
            .withColumn("level", F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level")))
            .withColumn("level", F.first("level", ignorenulls=True).over(
                order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("own", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .withColumn("own", F.greatest("own", F.lit(0.0))).drop("level"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float],
                 budget: float, epochs: int) -> DataFrame:
    """Budget of each leaf. ``leaves`` has the level columns and ``tokens``.

    ``weights`` gives a node, named by its path from the root, its weight among
    its siblings; nodes that it leaves out weigh 1, and nodes of weight 0 get
    nothing. No leaf gets more than ``epochs`` times its tokens.
    """
    spark = leaves.sparkSession
    nodes = leaves.withColumn("most", F.col("tokens") * F.lit(float(epochs)))
    given = {d: [(*path, float(w)) for path, w in weights.items() if len(path) == d]
             for d in range(1, len(levels) + 1)}
    for depth in range(1, len(levels) + 1):
        schema = ", ".join(f"`{c}` string" for c in levels[:depth]) + ", given double"
        here = spark.createDataFrame(given[depth], schema)
        nodes = nodes.join(F.broadcast(here), levels[:depth], "left").withColumn(
            f"w{depth}", F.coalesce("given", F.lit(1.0))).drop("given")
    nodes = nodes.where(reduce(Column.__and__, [F.col(f"w{d}") > 0 for d in range(1, len(levels) + 1)])
                        & (F.col("tokens") > 0))
    shares = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        children = nodes.groupBy(*path).agg(F.sum("most").alias("most"), F.first(f"w{depth}").alias("weight"))
        if shares is None:
            children = children.withColumn("budget", F.lit(float(budget)))
        else:
            children = children.join(shares, path[:-1])
        shares = _share(children, path[:-1]).select(*path, F.col("own").alias("budget"))
    return leaves.join(shares, levels)


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float],
                volume: float = 1.0, epochs: int = 4, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Choose how often each document is used, so that the tokens of the result
    follow the target weights as far as the texts allow.

    The budget is ``volume`` times the tokens of all documents. A leaf uses all
    its documents in every full pass that its budget holds, and of one more pass a
    prefix in a seeded random order, up to the document that fills the budget. A
    document is used at most ``epochs`` times.

    Returns the rows of ``docs`` that are used, with the column ``copies``. Tokens
    are runs of characters other than white space. Texts without any, null ones
    included, cost nothing and stay once. Null and empty level values are one node.
    Rows that repeat an id keep or lose their place together.
    """
    named = [f"_level{i}" for i in range(len(levels))]
    docs = docs.withColumns({n: F.coalesce(F.col(c).cast("string"), F.lit("")) for n, c in zip(named, levels)})
    sizes = stored(docs.select(F.col(id_col).alias("_id"), *named, F.coalesce(
        F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("tokens")), "mixture-sizes")
    leaves = sizes.groupBy(*named).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    leaves = leaf_budgets(leaves, named, weights, total * volume, epochs).withColumn(
        "full", F.floor(F.col("budget") / F.col("tokens") + 1e-9)).withColumn(
        "rest", F.col("budget") - F.col("full") * F.col("tokens"))
    leaves = stored(leaves.select(*named, "full", "rest"), "mixture-leaves")

    # The documents of the last pass are those up to a certain place in its order.
    order = lambda c, full="full": F.xxhash64(F.lit(seed), F.col(full), F.col(c))
    part = F.shiftright("order", 64 - SLICES)
    last = sizes.join(leaves.where("rest >= 1"), named).withColumn("order", order("_id")).withColumn("part", part)
    parts = last.groupBy(*named, "part").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    before = Window.partitionBy(*named).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))).where(
        "before < rest and before + tokens >= rest").select(*named, "part", "before")
    inside = Window.partitionBy(*named).orderBy("order").rangeBetween(Window.unboundedPreceding, -1)
    cuts = (last.join(parts, [*named, "part"])
            .withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
            .where("before < rest").groupBy(*named).agg(F.max("order").alias("cut")))
    plan = stored(leaves.join(cuts, named, "left").withColumnsRenamed({c: f"_{c}" for c in ("full", "rest", "cut")}), "mixture-plan")
    if plan.count() <= FEW_LEAVES:  # then the documents need no shuffle
        plan = F.broadcast(plan)
    words = F.coalesce(F.col(text_col).rlike(WORD), F.lit(False))
    copies = F.when(~words, 1).otherwise(
        F.coalesce("_full", F.lit(0)) + F.coalesce((order(id_col, "_full") <= F.col("_cut")).cast("int"), F.lit(0)))
    return docs.join(plan, named, "left").withColumn("copies", copies.cast("int")).where(
        "copies > 0").drop(*named, "_full", "_rest", "_cut")


#: Relative weights of the collections, of the languages in each, and of one source that is used less.
CORPUS_WEIGHTS = {
    ("crawl",): 3.0, ("library",): 2.0,
    **{(d, lang): w for d in ("crawl", "library")
       for lang, w in {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}.items()},
    ("crawl", "en", "src0"): 0.5,
}


def with_domain(docs: DataFrame) -> DataFrame:
    """Add ``domain``: sources src0 to src9 are crawls, the others libraries."""
    crawl = F.col("source").rlike("^src[0-9]$")
    return docs.withColumn("domain", F.when(crawl, "crawl").otherwise("library"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is used when the corpus is mixed to its target weights."""
    docs = with_domain(table(spark, data_dir, "documents"))
    return mix_sources(docs, ["domain", "lang", "source"], CORPUS_WEIGHTS).select(
        "doc_id", "domain", "lang", "source", "copies")
