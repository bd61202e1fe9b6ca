"""Shared beginnings of conversations as the nodes of a tree.

A node is a distinct sequence of first turns; all conversations that start with it
are its members.  The work is done on whole sequences: equal conversations are
collapsed into one weighted sequence first, those that other sequences continue
are found by an anti-join, and only then are prefixes aggregated.

No turn's text is shuffled, only its fingerprint and length.  A prefix is known
by sums of its turns' fingerprints, each mixed with the turn's place, which
``ordered_prefix`` computes in parallel within long conversations too.  Two
64-bit sums make a mistaken match about as likely as for a 128-bit hash.

Every node belongs to its smallest member.  Along one sequence the smallest member
only grows with depth, so a sequence owns its last nodes, from some depth on.
Whatever a subtree counts once per node can thus be taken from each sequence's
own part and summed over members; no walk through the tree is needed.

Defined results for odd input:

* NULL turn numbers come first, equal ones in order of role and fingerprint; repeated
  rows are turns of their own; NULL role or text counts as empty;
* rows without a conversation id are left out; extra columns are ignored;
* an empty table has no nodes, not even the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators.prefix import Prefix, ordered_prefix
from tempora.operators.scan import sorted_stream
from tempora.session import cut_lineage

NOTHING = hashlib.sha256(b"").hexdigest()
IDS_A_PIECE = 4096


def turn_prints(conversations: DataFrame) -> DataFrame:
    """(``conv_id``, ``place``, ``a``, ``b``, ``chars``): each turn's place from 1, fingerprint and length."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"),
        F.char_length(text).cast("long").alias("chars"),
    )
    placed = ordered_prefix(turns, [Prefix("place", "sum", F.lit(1))], ["turn", "role", "a", "b"], ["conv_id"])
    return placed.select("conv_id", "place", "a", "b", "chars")


def rebuild(turns: DataFrame, base: Column, shared: Column, most: int) -> DataFrame:
    """Conversations whose first ``shared`` turns are those of conversation ``base``.

    Both are expressions over ``conv_id``; ``shared`` is at most ``most``.  Returns
    ``conv_id``, ``depth`` from 1, ``a``, ``b`` and ``chars``; a conversation left
    without turns has one row of depth 0.
    """
    own = turns.withColumn("shared", shared)
    heads = turns.select("conv_id").distinct().withColumns({"shared": shared, "base": base})
    lent = turns.filter(F.col("place") <= most).select(F.col("conv_id").alias("base"), "place", "a", "b", "chars")
    begin = heads.join(lent, "base").filter("place <= shared")
    # The base may hold fewer turns than are asked for: later turns move up.
    counts = lent.groupBy("base").agg(F.count("*").alias("n"))
    sizes = heads.join(counts, "base", "left").select("conv_id", F.least("shared", F.coalesce("n", F.lit(0))).alias("lent"))
    rest = own.filter("place > shared").join(sizes, "conv_id")
    columns = ["conv_id", "depth", "a", "b", "chars"]
    zero = F.lit(0).cast("long")
    return (
        begin.withColumn("depth", F.col("place"))
        .select(columns)
        .union(rest.withColumn("depth", F.expr("place - shared + lent")).select(columns))
        .union(sizes.select("conv_id", zero, zero, zero, zero))
    )


def _hash_ends(chunks: Iterator[dict[str, list]]) -> Iterator[list[tuple]]:
    """SHA-256 over each sequence's pieces of ids, fed in order."""
    now, digest = None, None
    for chunk in chunks:
        out = []
        for sequence, ids in zip(chunk["sequence"], chunk["ids"]):
            if sequence != now:
                if now is not None:
                    out.append((now, digest.hexdigest()))
                now, digest = sequence, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield out
    if now is not None:
        yield [(now, digest.hexdigest())]


def collapse(rebuilt: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Equal conversations as one sequence named after its smallest conversation.

    Returns the sequences (``sequence``, ``weight``, ``length``, ``chars``, ``a``, ``b``,
    ``ends_sha256``) and their prefixes (``sequence``, ``length``, ``depth``, ``a``, ``b``, and
    the characters ``upto`` the last turn's end and ``before`` its start).
    """
    # Each turn's fingerprint is mixed with its depth, so that the order of turns matters.
    def mixed(c: str) -> Column:
        return F.when(F.col("depth") > 0, F.xxhash64("depth", c)).otherwise(0).cast("decimal(20,0)")

    sums = [Prefix("a_", "sum", mixed("a")), Prefix("b_", "sum", mixed("b")), Prefix("upto", "sum", F.col("chars"))]
    prefixes = cut_lineage(
        ordered_prefix(rebuilt, sums, ["depth"], ["conv_id"]).select(
            "conv_id", "depth", F.col("a_").alias("a"), F.col("b_").alias("b"), "upto", (F.col("upto") - F.col("chars")).alias("before")
        )
    )
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b", "upto")).alias("all")).select("conv_id", "all.*")
    same = ["depth", "a", "b"]
    groups = whole.groupBy(*same).agg(
        F.min("conv_id").alias("sequence"), F.count("*").alias("weight"), F.first("upto").alias("chars")
    )
    groups = cut_lineage(groups)
    members = whole.select("conv_id", *same).join(groups.select("sequence", *same), same)
    # Ids of many equal conversations are put in order and joined in pieces of
    # neighbouring ids; only the finished pieces meet in one task.
    pieces = members.groupBy("sequence", F.floor(F.col("conv_id") / IDS_A_PIECE).alias("piece")).agg(
        F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string"))).alias("ids")
    )
    schema = T.StructType([T.StructField("sequence", T.LongType()), T.StructField("ends_sha256", T.StringType())])
    ends = sorted_stream(pieces, ["sequence"], ["piece"], _hash_ends, schema)
    sequences = groups.join(ends, "sequence").withColumnRenamed("depth", "length")
    names = groups.select(F.col("sequence").alias("conv_id"), F.col("depth").alias("length"))
    return sequences, prefixes.join(names, "conv_id").withColumnRenamed("conv_id", "sequence")


def prefix_tree(rebuilt: DataFrame) -> DataFrame:
    """One row per node of the tree over ``rebuilt`` conversations.

    ``conv_id`` (smallest member) and ``depth`` name a node, ``parent_conv_id`` its
    parent.  ``n_convs`` counts members, ``n_children`` nodes one turn longer,
    ``n_leaves`` nodes below or at it that nothing continues, ``saved_tokens`` the
    characters that storing each node of the subtree once saves, and
    ``ends_sha256`` digests the ids of the members that end here.
    """
    sequences, prefixes = (cut_lineage(x) for x in collapse(rebuilt))
    first = F.lit(sequences.agg(F.min("sequence")).first()[0]).cast("long")

    # A sequence that no other continues is a leaf.
    continued = prefixes.filter("depth < length").select(F.col("depth").alias("length"), "a", "b").distinct()
    leaves = sequences.join(continued, ["length", "a", "b"], "left_anti").select("sequence", F.lit(1).alias("leaf"))

    # The smallest member of every node, written before it is joined: Spark can
    # then split the nodes that a large part of all sequences shares.
    inner = prefixes.filter("depth > 0")
    owners = cut_lineage(inner.groupBy("depth", "a", "b").agg(F.min("sequence").alias("owner")))
    owned = cut_lineage(inner.join(owners, ["depth", "a", "b"]).select("sequence", "depth", "upto", "before", "owner"))

    # The part of each sequence that belongs to smaller ones: its depth, its
    # characters, and the owner of its last node.
    lent = owned.filter("owner <> sequence").groupBy("sequence").agg(
        F.max("depth").alias("lent_depth"), F.max("upto").alias("lent_chars"), F.max_by("owner", "depth").alias("lender")
    )
    facts = cut_lineage(
        sequences.drop("a", "b")
        .join(lent, "sequence", "left")
        .join(leaves, "sequence", "left")
        .fillna(0, ["lent_depth", "lent_chars", "leaf"])
    )
    root = facts.select("*", *(F.lit(0).cast("long").alias(c) for c in ("depth", "upto", "before")), first.alias("owner"))
    parent = (
        F.when(F.col("depth") == 1, first)
        .when(F.col("depth") > F.col("lent_depth") + 1, F.col("sequence"))
        .when(F.col("depth") > 1, F.col("lender"))
    )
    ends = F.max(F.when(F.col("depth") == F.col("length"), F.col("ends_sha256")))
    return (
        owned.join(facts, "sequence")
        .unionByName(root)
        .groupBy(F.col("owner").alias("conv_id"), "depth")
        .agg(
            F.max(F.when(F.col("owner") == F.col("sequence"), parent)).alias("parent_conv_id"),
            F.sum("weight").alias("n_convs"),
            F.count_if(F.expr("depth >= lent_depth AND depth < length")).alias("n_children"),
            F.sum("leaf").cast("long").alias("n_leaves"),
            F.sum(F.expr("weight * (chars - before) - (chars - greatest(before, lent_chars))")).alias("saved_tokens"),
            F.coalesce(ends, F.lit(NOTHING)).alias("ends_sha256"),
        )
    )
