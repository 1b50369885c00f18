"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows of each part of a dataset, such as a language, are the leaves of a tree in which every
two neighbours are hashed into their parent; the parts' roots are the leaves of one more tree.
Digests are lower-case SHA-256 in hexadecimal and are hashed as that text.

Trees are built in aligned blocks of neighbouring nodes.  A block keeps each of its levels as
one string of digests, so parents are hashes of substrings of fixed width, and the substrings
that flank a node's path upwards are its proof.  The blocks' own roots are the nodes of a
smaller tree, which is built in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinescope.operators.report import global_positions
from cinescope.session import materialize, run_dir

# A block holds 2 ** BLOCK_LEVELS neighbouring nodes.
BLOCK_LEVELS = 8

# Level after level of a block, for as long as the whole tree has more than one node there.
_LEVELS = f"""
    aggregate(sequence(1, {BLOCK_LEVELS}), array(array_join(members.digest, '')), (levels, height) ->
        if(nodes > shiftleft(1L, height - 1),
           levels || array(array_join(transform(
               sequence(0, (length(levels[height - 1]) - 1) div 128),
               run -> sha2(substring(levels[height - 1], 128 * run + 1, 128), 256)), '')),
           levels))"""

# What stands before and after a node and its forebears within their pairs.
_FLANKS = """
    transform(slice(levels, 1, size(levels) - 1), (level, height) -> named_struct(
        'before', if(shiftright(at, height) % 2 = 1, substring(level, 64 * shiftright(at, height) - 63, 64), ''),
        'after', if(shiftright(at, height) % 2 = 0, substring(level, 64 * shiftright(at, height) + 65, 64), '')))"""


def row_digest(*columns: Column) -> Column:
    """One digest of several values: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(siblings, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _trees(nodes: DataFrame, path: str) -> list[DataFrame]:
    """The blocks of every tree, from the leaves up to one block a tree.

    ``nodes`` has the columns tree, nodes (how many the tree has), place (from 0), digest and row.
    """
    heights = []
    while True:
        blocks = (nodes.groupBy("tree", "nodes", F.shiftright("place", BLOCK_LEVELS).alias("place"))
                  .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("members")))
        heights.append(materialize(blocks.withColumn("levels", F.expr(_LEVELS)), f"{path}/{len(heights)}"))
        if (heights[-1].agg(F.max("nodes")).first()[0] or 0) <= 1 << BLOCK_LEVELS:
            return heights
        nodes = heights[-1].select("tree", F.expr(f"(nodes - 1) div {1 << BLOCK_LEVELS} + 1").alias("nodes"), "place",
                                   F.element_at("levels", -1).alias("digest"), F.lit(None).cast("int").alias("row"))


def _with_siblings(heights: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, place, digest, row, siblings`` and ``above``'s other columns for each leaf; ``above`` has each tree's own siblings."""
    above = above.withColumn("place", F.lit(0).cast("long"))
    kept = [c for c in above.columns if c not in ("tree", "place", "siblings")]
    for blocks in reversed(heights):
        above = (blocks.join(above, ["tree", "place"]).select("tree", "levels", "siblings", *kept, F.explode("members").alias("member"))
                 .withColumn("at", (F.col("member.place") % (1 << BLOCK_LEVELS)).cast("int"))
                 .select("tree", "member.*", F.concat(F.expr(_FLANKS), "siblings").alias("siblings"), *kept))
        if blocks is not heights[0]:
            above = above.drop("digest", "row")
    return above


def with_proofs(leaves: DataFrame, part: str, order: list[str]) -> DataFrame:
    """Each row of ``leaves`` with ``subroot``, the root of its part, ``root``, that of all, and ``siblings``, its proof.

    ``leaves`` has a ``leaf`` digest a row (see ``row_digest``); other columns are kept.  Within a value of ``part``
    leaves stand in the given order, equal ones by digest, and parts in the bytewise order of their
    value, null first.  The last node of a level stands alone if their number is odd, and is hashed alone.  A part of one row has
    that row's leaf as subroot, and likewise a dataset of one part.  No rows give no rows.
    ``folded_root(leaf, siblings)`` is ``root`` exactly if the leaf is unchanged.
    """
    path = run_dir(leaves.sparkSession, "manifest")
    rows = materialize(leaves.select(F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("tree"),
                                     F.struct(*leaves.columns).alias("row")), f"{path}/leaves")
    placed = global_positions(rows, ["tree", *(f"row.{c}" for c in [*order, "leaf"])])
    trees = materialize(placed.groupBy("tree").agg(F.count("*").alias("nodes"), F.min("position").alias("first")), f"{path}/parts")
    nodes = placed.join(trees, "tree").select("tree", "nodes", (F.col("position") - F.col("first")).alias("place"),
                                              F.col("row.leaf").alias("digest"), "row")
    heights = _trees(nodes, f"{path}/rows")

    tops = global_positions(heights[-1].select("tree", F.element_at("levels", -1).alias("digest")), ["tree"])
    parts = _trees(tops.select(F.lit("").alias("tree"), F.lit(trees.count()).alias("nodes"), (F.col("position") - 1).alias("place"),
                               "digest", F.col("tree").alias("row")), f"{path}/roots")
    no_siblings = F.array().cast("array<struct<before:string,after:string>>")
    root = parts[-1].select("tree", F.element_at("levels", -1).alias("root"), no_siblings.alias("siblings"))
    subroots = materialize(_with_siblings(parts, root).select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), "root", "siblings"),
                           f"{path}/subroots")
    return _with_siblings(heights, subroots).select("row.*", "subroot", "root", "siblings")
