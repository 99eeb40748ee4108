"""A Merkle manifest of a dataset: one root that stands for every row, and for
each row the sibling digests that lead from it to the root.

Rows are leaves of their group's tree, in order, and the groups' roots are the
leaves of the dataset's tree. Aligned blocks of ``BLOCK`` neighbours keep a tree
level as one string of hexadecimal digests. A fixed-width substring of it is a
run of siblings: its hash is the parent, and what flanks a node in it belongs to
the node's proof. The blocks' roots are the nodes of the next, much smaller
table, which is treated alike until a single node is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.tables import stored

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Consecutive nodes that share a parent.
RUN = 3
#: Levels that one block covers.
LEVELS = 5
BLOCK = RUN**LEVELS
DIGEST = 64


def digest(value: Column) -> Column:
    """The lowercase hexadecimal SHA-256 of a string."""
    return F.sha2(value.cast("binary"), 256)


def leaf_digest(fields: list[Column]) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its
    value as text, or as ``-`` where it is null."""
    texts = [f.cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded(path: Column, leaf: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def siblings(path: Column) -> Column:
    """All sibling digests of a path as one string, from the leaf up, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``position`` from 0 in each ``tree`` and the tree's ``total``.

    One range-partitioned sort spreads a large tree over many tasks; a row's
    position is its place in its part and the sizes of the parts before."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["tree", *order]
    # stored first, as the sort reads its input twice
    in_order = stored(rows, "leaves").repartitionByRange(parts, *keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    in_order = stored(in_order.withColumn("_part", F.shiftright("_row", 33)), "ordered-leaves")
    sizes = in_order.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_rows")
    starts = sizes.select("tree", "_part", F.sum("_rows").over(tree).alias("total"), (before - F.col("_first")).alias("_shift"))
    return in_order.join(stored(starts, "tree-parts"), ["tree", "_part"]).select("tree", (F.col("_row") + F.col("_shift")).alias("position"), "total", "node", "row")


def _parents(level: Column) -> Column:
    """The next level: the digests of a level's runs."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (RUN * DIGEST)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda k: digest(F.substring(level, k * (RUN * DIGEST) + 1, F.lit(RUN * DIGEST)))), "")


def _flanks(at: Column) -> Column:
    """The siblings left and right of the node with number ``at`` of the block,
    on every level that has a parent level."""
    steps = []
    for k in range(LEVELS):
        level, node = F.col(f"level_{k}"), F.floor(at / RUN**k).cast("int")
        in_run = node % RUN
        left = F.substring(level, (node - in_run) * DIGEST + 1, in_run * DIGEST)
        right = F.substring(level, (node + 1) * DIGEST + 1, (RUN - 1 - in_run) * DIGEST)
        steps.append(F.when(F.col(f"level_{k + 1}").isNotNull(), F.struct(left.alias("left"), right.alias("right"))))
    return F.array_compact(F.array(*steps))


def _trees(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``path`` of every node to the ``top`` of its tree, beside ``tree``,
    ``position`` and ``row``; and the ``top`` of every ``tree``."""
    block = F.floor(F.col("position") / BLOCK).alias("block")
    blocks = nodes.groupBy("tree", block).agg(
        F.first("total").alias("total"), F.sort_array(F.collect_list(F.struct("position", "node", "row"))).alias("nodes")
    )
    blocks = blocks.withColumn("level_0", F.array_join("nodes.node", ""))
    for k in range(LEVELS):
        below = F.col(f"level_{k}")
        # the levels of a tree within one block end at its top
        goes_on = (F.col("total") > BLOCK) | (F.length(below) > DIGEST)
        blocks = blocks.withColumn(f"level_{k + 1}", F.when(goes_on, _parents(below)))
    top = F.coalesce(*[F.col(f"level_{k}") for k in range(LEVELS, -1, -1)])
    blocks = stored(blocks.withColumn("top", top), "tree-blocks")
    path, tops = _flanks, blocks
    if blocks.filter(F.col("total") > BLOCK).head(1):
        above = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("top").alias("node"), F.lit(0).alias("row"))
        paths, tops = _trees(above)
        above = stored(paths.select("tree", F.col("position").alias("block"), F.col("path").alias("above"), "top"), "tree-paths")
        blocks = blocks.drop("top").join(above, ["tree", "block"])

        def path(at: Column) -> Column:
            return F.concat(_flanks(at), F.col("above"))

    with_paths = F.transform("nodes", lambda n: F.struct(n["position"].alias("position"), n["row"].alias("row"), path(n["position"] % BLOCK).alias("path")))
    return blocks.select("tree", "top", F.inline(with_paths)), tops.select("tree", "top")


def merkle_manifest(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds to each row ``subroot``, the root of its group's tree, ``root``, that
    of the whole dataset, and ``path``: the siblings (``left``, ``right``) on
    each level from the row to the root.

    ``leaves`` has the digest of each row in ``leaf``. A group's rows are sorted
    by ``order``, then ``leaf``; groups by name, null first. On each level every
    ``RUN`` consecutive nodes, or what is left of them at the end, become one,
    until one node remains. Other columns stay; those named like the new ones are
    replaced. An empty table gives no rows.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    # null comes before any name, and names keep their order
    tree = F.coalesce(F.concat(F.lit("="), leaves[group].cast("string")), F.lit(""))
    keys = [leaves[c].alias(f"_key_{k}") for k, c in enumerate(order)]
    rows = leaves.select(tree.alias("tree"), leaves["leaf"].alias("node"), *keys, F.struct(*[leaves[c] for c in kept]).alias("row"))
    in_groups, tops = _trees(_numbered(rows, [*[f"_key_{k}" for k in range(len(order))], "node"]))
    groups, _ = _trees(_numbered(tops.select(F.lit("").alias("tree"), F.col("top").alias("node"), F.col("tree").alias("row")), ["row"]))
    in_dataset = stored(groups.select(F.col("row").alias("tree"), F.col("path").alias("above"), F.col("top").alias("root")), "dataset-paths")
    return in_groups.join(in_dataset, "tree").select("row.*", F.col("top").alias("subroot"), "root", F.concat("path", "above").alias("path"))
