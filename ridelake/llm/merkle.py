"""Merkle trees over the rows of a table, to prove that a row is unchanged.

Rows are leaves in order, one tree per group (such as a source); the roots of
these trees, ordered by group, are the leaves of a last tree, whose root stands
for the table. A node is the SHA-256 of its up to 16 children.

Trees grow in rounds. Each round cuts a level into aligned blocks and keeps a
block's nodes as one string of fixed-width digests. Substrings of it hash to the
parents, and what flanks a node in its substring are its siblings. The top
nodes of the blocks are the level that the next round starts from.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.worktables import WorkTables

FAN_OUT = 16
BLOCK = FAN_OUT**2
_WIDTH = 64  # characters of a digest
_PATH = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column) -> Column:
    """Digest of a row: of each field its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(leaves: DataFrame, order: list[str], tables: WorkTables, name: str) -> DataFrame:
    """``leaves`` with their ``position`` within their tree, from 0.

    Rows are sorted over all tasks, so a tree of any size spreads. Only the first
    tree of a task can have begun in an earlier one, so there is at most one
    starting number a task to be added.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = tables.keep(ranged.withColumn("row", F.monotonically_increasing_id()), f"{name}-sorted")
    ranged = ranged.withColumn("task", F.shiftright("row", 33))
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("tree", "task").count().withColumn("start", F.sum("count").over(earlier)).where("start > 0").drop("count")
    here = F.row_number().over(Window.partitionBy("tree", "task").orderBy("row")) - 1
    placed = ranged.withColumn("here", here).join(F.broadcast(starts), ["tree", "task"], "left")
    return placed.withColumn("position", F.col("here") + F.coalesce("start", F.lit(0))).drop("row", "task", "here", "start")


def _parents(nodes: Column) -> Column:
    """The digests of each run of sixteen nodes, as one string like ``nodes``."""
    run = FAN_OUT * _WIDTH
    starts = F.sequence(F.lit(0), F.floor((F.length(nodes) - 1) / run).cast("int"))
    return F.array_join(F.transform(starts, lambda k: F.sha2(F.substring(nodes, k * run + 1, F.lit(run)), 256)), "")


def _flanks(nodes: Column, place: Column) -> Column:
    """The siblings left and right of the node at ``place``."""
    run, inside = F.floor(place / FAN_OUT) * FAN_OUT * _WIDTH, place % FAN_OUT * _WIDTH
    left = F.substring(nodes, (run + 1).cast("int"), inside.cast("int"))
    right = F.substring(nodes, (run + inside + _WIDTH + 1).cast("int"), ((FAN_OUT - 1) * _WIDTH - inside).cast("int"))
    return F.struct(left.alias("left"), right.alias("right"))


def _grow(nodes: DataFrame, tables: WorkTables, name: str) -> list[DataFrame]:
    """Blocks of all rounds, from the leaves up.

    ``nodes`` has tree, position, node and possibly more. Blocks have tree, block,
    ``children`` (the block's rows of ``nodes``), the strings ``nodes`` and
    ``parents``, ``top`` (their common ancestor) and ``last`` (the tree has no
    other block, so that ``top`` is its root).
    """
    rounds = []
    while True:
        child = F.struct("position", *(c for c in nodes.columns if c not in ("tree", "position")))
        blocks = nodes.groupBy("tree", F.expr(f"position div {BLOCK}").alias("block")).agg(F.sort_array(F.collect_list(child)).alias("children"))
        blocks = blocks.withColumn("nodes", F.array_join("children.node", ""))
        blocks = blocks.withColumn("parents", _parents(F.col("nodes")))
        blocks = tables.keep(blocks, f"{name}-nodes-{len(rounds)}")
        # A tree with a second block goes on; these are looked up by tree and block, so that no tree gathers.
        more = blocks.where("block = 1").select("tree", F.lit(0).cast("bigint").alias("block"), F.lit(True).alias("more"))
        blocks = blocks.join(more, ["tree", "block"], "left").withColumn("last", (F.col("block") == 0) & F.col("more").isNull()).drop("more")
        size = F.size("children")
        top = (
            F.when(F.col("last") & (size == 1), F.col("nodes"))
            .when(F.col("last") & (size <= FAN_OUT), F.col("parents"))
            .otherwise(F.sha2("parents", 256))
        )
        blocks = tables.keep(blocks.withColumn("top", top), f"{name}-round-{len(rounds)}")
        rounds.append(blocks)
        nodes = blocks.where("not last").select("tree", F.col("block").alias("position"), F.col("top").alias("node"))
        if nodes.isEmpty():
            return rounds


def _descend(rounds: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The rows under all trees as ``child``, each with its ``tree``, its ``path`` and the tree's ``subroot``.

    ``roots`` has, per tree, the path above it. A path lists the siblings from a
    node's own level up.
    """
    above = None
    for blocks in reversed(rounds):
        tops = blocks.where("last").select("tree", "block", F.col("top").alias("subroot")).join(roots, "tree").select("tree", "block", "path", "subroot")
        above = tops if above is None else tops.unionByName(above)
        size, place = F.size("children"), F.col("place")
        levels = F.when(F.col("last") & (size == 1), 0).when(F.col("last") & (size <= FAN_OUT), 1).otherwise(2)
        rows = blocks.withColumn("levels", levels).join(above, ["tree", "block"])
        rows = rows.select("tree", "subroot", "path", "levels", "nodes", "parents", F.posexplode("children").alias("place", "child"))
        within = F.array(_flanks(F.col("nodes"), place), _flanks(F.col("parents"), F.floor(place / FAN_OUT)))
        rows = rows.select("tree", "subroot", F.concat(F.slice(within, F.lit(1), F.col("levels")), "path").alias("path"), "child")
        above = rows.select("tree", F.col("child.position").alias("block"), "path", "subroot")
    return rows


def prove_rows(leaves: DataFrame, order: list[str]) -> DataFrame:
    """All rows of ``leaves`` with ``path``, ``subroot`` and ``root``.

    ``leaves`` has ``tree`` (text, not null), ``node`` (the row's digest) and any
    other columns. Within a tree, rows ascend by ``order``, nulls first, and then
    by node; equal rows are leaves of their own. A path has the siblings of each
    level from the leaf to the root. An empty table has no rows and no root.
    """
    tables = WorkTables(leaves.sparkSession, "merkle")
    rounds = _grow(_numbered(leaves, [*order, "node"], tables, "leaves"), tables, "leaves")
    subroots = [blocks.where("last").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("node")) for blocks in rounds]
    crown = _grow(_numbered(reduce(DataFrame.unionByName, subroots), ["name"], tables, "trees"), tables, "trees")
    root = crown[-1].where("last").first()
    nothing_above = leaves.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(_PATH).alias("path"))
    roots = tables.keep(_descend(crown, nothing_above).select(F.col("child.name").alias("tree"), "path"), "paths")
    rest = [F.col("child")[c].alias(c) for c in leaves.columns if c != "tree"]
    return _descend(rounds, roots).select("tree", *rest, "path", "subroot", F.lit(root and root.top).alias("root"))


def fold_path(node: Column, path: Column) -> Column:
    """The root that follows from a node and the siblings on its path."""
    return F.aggregate(path, node, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def document_leaves(docs: DataFrame, *more: Column) -> DataFrame:
    """Documents as leaves of one tree per source, with ``doc_id`` and ``more`` columns.

    Trees are named so that they sort like their sources, null first.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    return docs.select(tree.alias("tree"), "doc_id", document_digest(F.col("text")).alias("node"), *more)


def document_digest(text: Column) -> Column:
    """Digest of a document's row with ``text`` as its text."""
    return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)


def verify_documents(docs: DataFrame, claimed_text: Column) -> DataFrame:
    """Whether each document, with ``claimed_text`` in place of its text, still leads to the root of ``docs``.

    Returns per row doc_id, leaf, subroot, root, proof_sha256, folded_root and
    verified. Any column may be null and texts may be empty; a null text differs
    from an empty one. Columns besides doc_id, source, lang, n_chars and text
    are neither covered nor returned.
    """
    proved = prove_rows(document_leaves(docs, document_digest(claimed_text).alias("claimed")), ["doc_id"])
    folded = fold_path(F.col("claimed"), F.col("path"))
    return proved.select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
