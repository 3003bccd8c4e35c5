"""Prefix trie of conversations: which openings they share, and what sharing saves.

A node of depth d stands for one distinct sequence of first d turns; its members
are the conversations that start with it. Turns are read in blocks of a fixed
length. Conversations are grouped by the digests of whole blocks first, so copies
of a block go on as one row. Only where different blocks follow the same opening
are their turns compared one by one, to find where they part.

Every conversation learns how many of its first turns it shares with a member of
smaller id. The figures of a node are sums of that over its members, so they need
no walk through the trie, however deep it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recengine.llm.common import stored

BLOCK = 4  # turns of a block
HOT = 1000  # so many keys at most can each hold more than one in HOT rows
WORD = r"[^\x20\x09-\x0D]+"
LIST = 16  # ids that agree in all but so many low bits are joined in one string


def _digest(*columns: Column | str) -> Column:
    """128 bits of the given columns."""
    return F.struct(F.xxhash64(F.lit(1), *columns).alias("a"), F.xxhash64(F.lit(2), *columns).alias("b"))


def _with_hot_keys(rows: DataFrame, keys: DataFrame, key: str, weight: str) -> DataFrame:
    """Left join to ``keys``, which has one row for each key, held by ``weight`` of ``rows``.

    The keys that hold many of the rows are broadcast, at most ``HOT`` of them;
    the others are shuffled, and none of them is large.
    """
    total = keys.agg(F.sum(weight)).first()[0] or 0
    hot = F.col(weight) * HOT > total
    value = F.struct(*[c for c in keys.columns if c != key]).alias("_value")
    near = rows.join(F.broadcast(keys.where(hot).select(key, value)), key, "left")
    far = near.where("_value is null").drop("_value").join(keys.where(~hot).select(key, value), key, "left")
    return near.where("_value is not null").unionByName(far).select(*rows.columns, "_value.*")


def turn_blocks(turns: DataFrame, conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """The blocks of every conversation; the root is a block of its own.

    ``path`` has an entry for each turn of the block: depth, digests of the
    conversation up to this turn and up to the one before, words of all turns
    before. ``last`` is the digest at the block's end.
    """
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    rows = (conversations.where("conv_id is not null").select("conv_id").distinct().select(
                "conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                _digest(F.lit("")).alias("said"), F.lit(0).cast("long").alias("words"))
            .unionByName(turns.where("conv_id is not null").select(
                "conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                _digest(role, text).alias("said"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))))
    order = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), "role", "said")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (rows.withColumn("depth", F.row_number().over(order) - 1)
            .withColumn("here", _digest("depth", "said"))
            .withColumns({
                "node": F.struct(F.bit_xor("here.a").over(so_far).alias("a"), F.bit_xor("here.b").over(so_far).alias("b")),
                "before": F.sum("words").over(so_far) - F.col("words"),
                "turns": F.max("depth").over(whole), "all_words": F.sum("words").over(whole)})
            .withColumn("parent", F.coalesce(
                F.lag("node").over(order), F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")))))
    return (rows.groupBy("conv_id", "turns", "all_words", F.ceil(F.col("depth") / block).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("depth", "node", "parent", "before"))).alias("path"))
            .select("conv_id", "turns", "all_words", "path", F.element_at("path", -1)["node"].alias("last")))


def _shared_openings(same: DataFrame) -> DataFrame:
    """For each conversation that is the smallest member of a node: the first such
    node's depth, the words before it, and whether the last such node is a leaf.

    ``same`` has the distinct blocks. Turns are grouped only in blocks with siblings.
    """
    each = same.select("siblings", "conv_id", "n", "ends", F.size("path").alias("size"), F.posexplode("path").alias("at", "t"))
    each = each.select("siblings", "conv_id", "n", F.when(F.col("at") == F.col("size") - 1, F.col("ends")).otherwise(0).alias("ends"),
                       "t.node", "t.depth", "t.before")
    parted = each.where("siblings > 1").groupBy("node", "depth", "before").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"), F.sum("ends").alias("ends"))
    return (parted.unionByName(each.where("siblings = 1").drop("siblings"))
            .groupBy("conv_id").agg(F.min(F.struct("depth", "before")).alias("own"), F.max(F.expr("n = ends")).alias("leaf"))
            .select("conv_id", F.col("own.depth").alias("own_from"), F.col("own.before").alias("shared"), "leaf"))


def _list_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ``conv_id`` of each ``node``.

    Ids are joined in pieces of bounded length; a task reads the pieces of a node
    one after another, so it never holds a whole list.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = (ends.groupBy("node", F.shiftright("conv_id", LIST).alias("part")).agg(F.array_join(ids, ",").alias("ids"))
              .select("node.a", "node.b", "part", "ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, state.hexdigest())])

    hashed = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "part").mapInArrow(run, "a long, b long, hash string")
    return hashed.select(F.struct("a", "b").alias("node"), F.col("hash").alias("ends_sha256"))


def _rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, text = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())], ["a", "b", "hash"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """All nodes of the trie of conversations, known by smallest member and depth.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn``, null first, then by role and by a hash
    of the text; repeated rows are turns of their own. A null role or text is an
    empty one. Rows without ``conv_id`` are left out. ``conversations`` may name
    further ids in ``conv_id``, of conversations without turns. Without any
    conversation there is no node.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes from here
    on), ``saved_tokens`` (words that need no second reading when members from here
    on share their openings) and ``ends_sha256`` (hash of the sorted ids of
    conversations that end here).
    """
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    blocks = stored(turn_blocks(turns, ids, block), "conversation-blocks")
    end = F.element_at("path", -1)["depth"]
    same = blocks.groupBy("last", "path").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.count_if(F.col("turns") == end).alias("ends"))
    same = stored(same.withColumn("opening", F.col("path")[0]["parent"]), "conversation-blocks")
    same = stored(_with_hot_keys(same, same.groupBy("opening").agg(F.count("*").alias("siblings")), "opening", "siblings"),
                  "conversation-blocks")

    members = blocks.join(_shared_openings(same), "conv_id", "left").select(
        "conv_id", "turns", "last", "path", F.coalesce("leaf", F.lit(False)).alias("leaf"),
        F.coalesce("own_from", F.col("turns") + 1).alias("own_from"), F.coalesce("shared", "all_words").alias("shared"))
    sums = members.groupBy("last", "path").agg(
        F.count("*").alias("n"), F.min(F.struct("conv_id", "own_from", "shared")).alias("least"), F.sum("shared").alias("shared"),
        F.count_if((F.col("own_from") <= end + 1) & (end < F.col("turns"))).alias("children"), F.count_if("leaf").alias("leaves"))
    at_end = F.col("t.depth") == F.col("end")
    shared, before = F.col("least.shared"), F.col("t.before")
    each = (sums.join(same.select("last", "siblings"), "last")
            .select("*", end.alias("end"), F.explode("path").alias("t"))
            .select("siblings", "t.node", "t.parent", "t.depth", "least.conv_id", F.col("n").alias("n_convs"),
                    F.when(at_end, F.col("children")).otherwise((F.col("least.own_from") <= F.col("t.depth") + 1).cast("long")).alias("n_children"),
                    F.col("leaves").alias("n_leaves"),
                    (F.col("shared") - shared - (F.col("n") - 1) * before + F.greatest(shared - before, F.lit(0))).alias("saved_tokens")))
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    parted = each.where("siblings > 1").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in figures])
    nodes = stored(parted.unionByName(each.where("siblings = 1").drop("siblings")), "conversation-nodes")

    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_weight"))
    ends = _list_hashes(blocks.where(F.col("turns") == end).select(F.col("last").alias("node"), "conv_id"))
    none = hashlib.sha256(b"").hexdigest()
    return _with_hot_keys(nodes, parents, "parent", "_weight").join(ends, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *figures,
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
