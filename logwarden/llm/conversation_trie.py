"""The trie of all conversation prefixes: which beginnings conversations share, and what sharing them saves.

A node is a sequence of turns that at least one conversation starts with. It is known by hashes of
its turns and their places, so equal beginnings meet without comparing texts, and a node's parent
follows from the node itself.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.tables import corpus_table
from logwarden.llm.tree_totals import subtree_totals

#: Conversations that branch off from a common one, and the number of turns they take over at most.
FAMILY = 100
SHARED_TURNS = 5

_TURN = "struct<place:int,x:long,y:long,chars:long>"


def _hashes(place) -> list:
    return [F.xxhash64(place, "a", "b").alias("x"), F.xxhash64("b", place, "a").alias("y")]


def branched_prefixes(turns: DataFrame, family: int = FAMILY, shared_turns: int = SHARED_TURNS) -> DataFrame:
    """Every prefix of every conversation, after conversations were rebuilt as branches of their family's first.

    ``turns(conv_id, turn, role, text, ...)`` are ordered by turn, null first; equal turn numbers
    by content. Conversation c begins with the first h turns of conversation c - c % ``family``, where
    h = crc32(c) % (``shared_turns`` + 1), and goes on with its own turns after its first h. Null
    roles and texts count as empty; rows without a conv_id are left out. Returns ``conv_id``, ``depth``,
    ``node`` and ``parent`` (null for the empty prefix), ``chars`` of the last turn, and ``ends``: whether
    the conversation ends there.
    """
    role, text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    conv = F.col("conv_id").cast("long")
    rows = turns.where(conv.isNotNull()).select(
        (conv - conv % family).alias("first"), conv.alias("conv_id"), "turn", F.length(text).cast("long").alias("chars"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"))
    # Conversations of a family meet in one partition, which then serves every step below.
    own = Window.partitionBy("first", "conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    rows = (rows.repartition("first").withColumn("at", F.row_number().over(own))
            .withColumn("last", F.lead(F.lit(False), 1, True).over(own)))
    shared = (rows.where((F.col("conv_id") == F.col("first")) & (F.col("at") <= shared_turns))
              .select("first", F.col("at").alias("place"), *_hashes(F.col("at")), "chars")
              .groupBy("first").agg(F.array_sort(F.collect_list(F.struct("place", "x", "y", "chars"))).alias("head")))
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (shared_turns + 1)
    rows = (rows.join(shared, "first", "left").withColumn("taken", taken.cast("int"))
            .withColumn("head", F.slice(F.coalesce("head", F.array().cast(f"array<{_TURN}>")), F.lit(1), F.col("taken")))
            .withColumn("place", F.col("at") - F.col("taken") + F.size("head"))
            .withColumn("kept", F.col("at") > F.col("taken")))
    rows = rows.select("*", *[F.when(F.col("kept"), h).otherwise(F.lit(0).cast("long")).alias(h_name)
                              for h, h_name in zip(_hashes(F.col("place")), ("own_x", "own_y"))])
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    xor_head = lambda name: F.aggregate("head", F.lit(0).cast("long"), lambda total, t: total.bitwiseXOR(t[name]))
    rows = rows.select("*", *[F.bit_xor(f"own_{n}").over(so_far).bitwiseXOR(xor_head(n)).alias(n) for n in "xy"])
    prefix = lambda depth, x, y, before_x, before_y, chars, ends: F.struct(
        depth.cast("int").alias("depth"), F.struct(x.alias("x"), y.alias("y")).alias("node"),
        F.when(depth > 0, F.struct(before_x.alias("x"), before_y.alias("y"))).alias("parent"),
        chars.cast("long").alias("chars"), ends.alias("ends"))
    mine = prefix(F.col("place"), F.col("x"), F.col("y"), F.col("x").bitwiseXOR(F.col("own_x")),
                  F.col("y").bitwiseXOR(F.col("own_y")), F.col("chars"), F.col("last"))
    # A conversation's first row also stands for the turns taken over, and for the empty prefix.
    up_to = lambda depth, name: F.aggregate(F.slice("head", F.lit(1), depth), F.lit(0).cast("long"),
                                            lambda total, t: total.bitwiseXOR(t[name]))
    before = F.transform(F.sequence(F.lit(0), F.size("head")), lambda d: prefix(
        d, up_to(d, "x"), up_to(d, "y"), up_to(F.greatest(d - 1, F.lit(0)), "x"),
        up_to(F.greatest(d - 1, F.lit(0)), "y"), F.when(d > 0, F.get("head", d - 1)["chars"]).otherwise(0),
        (d == F.size("head")) & (F.col("n_turns") <= F.col("taken"))))
    whole = Window.partitionBy("first", "conv_id")
    none = F.array().cast("array<struct<depth:int,node:struct<x:long,y:long>,parent:struct<x:long,y:long>,"
                          "chars:long,ends:boolean>>")
    return (rows.withColumn("n_turns", F.count("*").over(whole))
            .select("conv_id", F.inline(F.concat(F.when(F.col("at") == 1, before).otherwise(none),
                                                 F.when(F.col("kept"), F.array(mine)).otherwise(none)))))


def _digests(batches):
    """SHA-256 of the comma-joined conv_ids of each node, from rows ordered by node and conv_id."""
    current, digest = None, None
    for batch in batches:
        nodes = batch.column("node")
        x, y = [np.asarray(nodes.field(n)) for n in "xy"]
        ids = batch.column("conv_id").to_pylist()
        starts = [0, *(np.flatnonzero((x[1:] != x[:-1]) | (y[1:] != y[:-1])) + 1).tolist()] if ids else []
        done = []
        for a, b in zip(starts, [*starts[1:], len(ids)]):
            node = (int(x[a]), int(y[a]))
            text = ",".join(map(str, ids[a:b])).encode()
            if node == current:
                digest.update(b"," + text)
                continue
            if digest:
                done.append((current, digest.hexdigest()))
            current, digest = node, hashlib.sha256(text)
        yield _digest_rows(done)
    if digest:
        yield _digest_rows([(current, digest.hexdigest())])


def _digest_rows(rows):
    nodes = pa.array([{"x": x, "y": y} for (x, y), _ in rows], pa.struct([("x", pa.int64()), ("y", pa.int64())]))
    return pa.record_batch([nodes, pa.array([d for _, d in rows], pa.string())], names=["node", "ends_sha256"])


def prefix_trie(prefixes: DataFrame) -> DataFrame:
    """One row per node of the trie of ``prefixes``, as ``branched_prefixes`` returns them.

    A node's ``conv_id`` is the smallest of the conversations that start with it, ``n_convs`` their
    number. ``n_leaves`` and ``saved_tokens`` cover the whole subtree: nodes without children, and
    the characters that need not be stored again because conversations share them. ``ends_sha256``
    stands for the conversations that end at the node. An empty table gives no node.
    """
    prefixes = prefixes.checkpoint()
    nodes = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.first("chars").alias("chars"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = (nodes.join(children, "node", "left").fillna(0, ["n_children"])
             .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
             .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars")).checkpoint())
    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"])
    ends = (prefixes.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_digests, "node struct<x:long,y:long>, ends_sha256 string"))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(totals, "node").join(ends, "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def conversation_prefix_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations, branched by families."""
    return prefix_trie(branched_prefixes(corpus_table(spark, data_dir, "conversations")))
