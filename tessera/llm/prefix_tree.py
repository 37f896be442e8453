"""The tree of shared openings of conversations.

A node is a distinct sequence of first turns.  Turns are hashed with their
place, and a running hash names every prefix.  Conversations are grouped by
blocks of several turns first; only where several blocks follow the same
prefix are their single turns compared.  Sums over a subtree need no walk
through the tree: each node's amount is booked on the smallest conversation
through it, and summed over the conversations of every node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.look_up import look_up
from tessera.session import cut_lineage

BLOCK_TURNS = 4
# Stands for a missing conversation id: it comes after all others.
_NO_ID = 2**63 - 1


def _blocks(turns: DataFrame) -> DataFrame:
    """Rows (conv, pa, pb, a, b, steps): blocks of turns between the prefixes (pa, pb) and (a, b).

    ``steps`` has an entry for each turn: its prefix, the one before it, depth,
    characters, and whether the conversation ends there.
    """
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("depth", F.row_number().over(order)).withColumn("last", F.lead("conv").over(order).isNull())
    hashed = placed.select("*", F.xxhash64(F.lit(1), "depth", "role", "text").alias("ha"),
                           F.xxhash64(F.lit(2), "depth", "role", "text").alias("hb"))
    chained = hashed.select("*", F.bit_xor("ha").over(so_far).alias("a"), F.bit_xor("hb").over(so_far).alias("b"))
    step = F.struct("depth", "a", "b", F.col("a").bitwiseXOR(F.col("ha")).alias("pa"),
                    F.col("b").bitwiseXOR(F.col("hb")).alias("pb"), F.length("text").cast("long").alias("chars"), "last")
    blocks = chained.groupBy("conv", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block")).agg(
        F.array_sort(F.collect_list(step)).alias("steps"))
    first, final = F.col("steps")[0], F.element_at("steps", -1)
    return blocks.select("conv", first["pa"].alias("pa"), first["pb"].alias("pb"), final["a"].alias("a"),
                         final["b"].alias("b"), "steps")


def _by_node(blocks: DataFrame, values: dict[str, Callable]) -> DataFrame:
    """``values`` aggregated over the conversations of every node, with the node's depth, prefixes and characters."""
    groups = blocks.groupBy("pa", "pb", "a", "b").agg(*[f(v).alias(v) for v, f in values.items()],
                                                      F.first("steps").alias("steps"))
    forks = groups.groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count("*").alias("n"))
    siblings = groups.select(F.col("pa").alias("a"), F.col("pb").alias("b"), F.col("a").alias("end"), "steps", *values)
    marked = look_up(siblings, forks.select("a", "b", "n", (F.col("n") > 1).alias("forked")), "n", "end")
    turns = marked.select("forked", F.explode("steps").alias("s"), *values).select(
        "forked", "s.a", "s.b", "s.depth", "s.pa", "s.pb", "s.chars", *values)
    node = ["a", "b", "depth", "pa", "pb", "chars"]
    parted = turns.where("forked").groupBy(*node).agg(*[f(v).alias(v) for v, f in values.items()])
    return parted.unionByName(turns.where("not forked").select(*node, *values))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with the same end as one row each: their names, joined by commas."""
    for batch in batches:
        runs: list[list] = []
        for a, b, conv, name in zip(*(c.to_pylist() for c in batch.columns)):
            if not runs or runs[-1][:2] != [a, b]:
                runs.append([a, b, conv, []])
            runs[-1][3].append(name)
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b, "conv": c, "names": ",".join(n)} for a, b, c, n in runs],
                                         pa.schema([("a", pa.int64()), ("b", pa.int64()), ("conv", pa.int64()), ("names", pa.string())]))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per end, from runs of names in order."""
    kind = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    end, digest = None, None
    for batch in batches:
        done = []
        for a, b, names in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, b) == end:
                digest.update(b",")
            else:
                if end:
                    done.append({"a": end[0], "b": end[1], "ends_sha256": digest.hexdigest()})
                end, digest = (a, b), hashlib.sha256()
            digest.update(names.encode())
        yield pa.RecordBatch.from_pylist(done, kind)
    if end:
        yield pa.RecordBatch.from_pylist([{"a": end[0], "b": end[1], "ends_sha256": digest.hexdigest()}], kind)


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per prefix, a digest of the conversations that end with it, from rows (a, b, conv).

    Ids are sorted in many tasks and joined to long runs there; only the digest
    itself, which has to read them in order, is one task's work.
    """
    name = F.when(F.col("conv") != _NO_ID, F.col("conv").cast("string")).otherwise("null")
    runs = (ends.select("a", "b", "conv", name.alias("name")).repartitionByRange("a", "b", "conv")
            .sortWithinPartitions("a", "b", "conv").mapInArrow(_packed, "a long, b long, conv long, names string"))
    ordered = runs.repartition("a", "b").sortWithinPartitions("a", "b", "conv")
    return ordered.select("a", "b", "names").mapInArrow(_digested, "a long, b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    Turns are ordered by number, nulls first, and those with the same number by
    role and text; null roles and texts are empty.  ``conversations`` may name
    further conversations, which have no turns.  Turns without a conversation id
    form one conversation that comes after all others.  Columns:

    * conv_id: the smallest conversation that starts with these turns; with
      depth, the number of turns, it names the node
    * parent_conv_id: conv_id of the node without the last turn; null for the root
    * n_convs, n_children, n_leaves: conversations that start so, nodes one turn
      longer, and nodes of the subtree that no turn follows
    * saved_tokens: characters of last turns that a cache of the subtree saves:
      each turn is read once, and not once for every conversation
    * ends_sha256: SHA-256 of the comma-joined ids of conversations that end here

    No turns and no conversations give no rows.
    """
    conv = F.coalesce(F.col(conv_col).cast("long"), F.lit(_NO_ID)).alias("conv")
    rows = turns.select(conv, F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    blocks = cut_lineage(_blocks(rows))
    final = F.element_at("steps", -1)
    ends = blocks.where(final["last"]).select("conv", "a", "b")
    if conversations is not None:
        silent = conversations.select(conv).distinct().join(ends, "conv", "left_anti")
        ends = ends.unionByName(silent.select("conv", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")))
    ends = cut_lineage(ends)

    none = F.lit(None).cast("long")
    zero = F.lit(0).cast("long")
    root = ends.groupBy().agg(F.count("*").alias("n"), F.min("conv").alias("conv")).where("n > 0").select(
        zero.alias("a"), zero.alias("b"), F.lit(0).alias("depth"), none.alias("pa"), none.alias("pb"), zero.alias("chars"), "n", "conv")
    nodes = cut_lineage(_by_node(blocks.withColumn("n", F.lit(1).cast("long")), {"n": F.sum, "conv": F.min}).unionByName(root))
    children = nodes.where("depth > 0").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count("*").alias("n_children"))
    # The nodes of one smallest conversation lie below one another, so a window holds no more than its turns.
    own = (F.col("n") - 1) * F.col("chars")
    above = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = cut_lineage(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"])
                        .select("*", own.alias("own"), F.coalesce(F.sum(own).over(above), zero).alias("above")))

    booked = nodes.groupBy("conv").agg(F.sum("own").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = _by_node(blocks.join(booked, "conv"), {"saved": F.sum, "leaves": F.sum}).select("a", "b", "saved", "leaves")
    total = booked.groupBy().agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")).select(
        zero.alias("a"), zero.alias("b"), "saved", "leaves")
    summed = nodes.join(sums.unionByName(total), ["a", "b"]).join(_end_digests(ends), ["a", "b"], "left")
    parents = nodes.select("a", "b", "n_children", F.col("conv").alias("parent"))
    below = summed.select(F.col("pa").alias("a"), F.col("pb").alias("b"), F.col("a").alias("end"), "conv", "depth", "n", "n_children",
                          "leaves", (F.col("saved") - F.col("above")).alias("saved"), "ends_sha256")
    found = look_up(below, parents, "n_children", "end")
    real = lambda c: F.when(F.col(c) != _NO_ID, F.col(c))
    return found.select(real("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), real("parent").alias("parent_conv_id"),
                        F.col("n").alias("n_convs"), "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
