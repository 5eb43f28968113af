"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

The digest of a row is a leaf.  The leaves of a group (a document's source) form a
tree of runs of ``FAN_OUT`` nodes, and the roots of all groups form another one.
Whoever has the manifest's root and a row's proof can check the row alone.

Proofs are made by pointer jumping.  Each node first knows its siblings and the run
above it.  A self-join then appends to each node's siblings those of the node it
points to and takes over that node's pointer, so the distance doubles until every
node points past the root.  Only runs take part; the leaves of a run share its path
and are unfolded at the end, so the long proofs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm.common import materialize, read_table
from hostelry.operators.ordering import with_row_number

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<left: string, right: string>>"


def _h(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its length in UTF-8 bytes, a colon and its text; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    return _h(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: _h(F.concat(step["left"], node, step["right"])))


def siblings(proof: Column) -> Column:
    """The digests in a proof, from the leaf to the root, joined."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _runs(nodes: DataFrame, height: int) -> DataFrame:
    """The runs of the nodes (tree, place, size, digest, item) of one level, with their members in order.

    ``size`` is the number of nodes that the tree has on the level.  The only node of one stands for itself.
    """
    runs = nodes.groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("place")).agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", "item"))).alias("members"), F.max("size").alias("level"))
    joined = F.array_join(F.col("members.digest"), "")
    return runs.select(
        "tree", "place", F.ceil(F.col("level") / FAN_OUT).alias("size"), F.lit(height).alias("height"), "level", "members",
        F.when(F.col("level") > 1, _h(joined)).otherwise(joined).alias("digest"),
        F.concat_ws("/", F.lit(height), "tree", "place").alias("item"))


def _members(runs: DataFrame, *others: str) -> DataFrame:
    """A row for each member of the runs: its digest and item, and ``steps``, the way to the run's digest."""
    def joined(start: Column | int, count: Column | int) -> Column:
        return F.array_join(F.slice("digests", start, count), "")

    each = runs.select(*others, "level", F.col("members.digest").alias("digests"), F.posexplode("members").alias("at", "member"))
    step = F.struct(joined(1, F.col("at")).alias("left"), joined(F.col("at") + 2, FAN_OUT).alias("right"))
    return each.select(*others, "member.digest", "member.item",
                       F.when(F.col("level") > 1, F.array(step)).otherwise(F.array().cast(STEPS)).alias("steps"))


def _climb(nodes: DataFrame, size: int, height: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Build the trees above ``nodes``, of which the largest has ``size``.

    Returns the links of each level (item, height, up, digest, steps), the last node of each tree, and the height reached.
    """
    links, tops = [], nodes.where("size = 1")
    while size > 1:
        runs = materialize(_runs(nodes.where("size > 1"), height + 1))
        below = runs.select("*", F.col("item").alias("up"))
        links.append(_members(below, "up").withColumn("height", F.lit(height)))
        nodes, size, height = runs.drop("members", "level"), -(-size // FAN_OUT), height + 1
        tops = tops.unionByName(nodes.where("size = 1"))
    return links, tops, height


def _paths(links: DataFrame, height: int) -> DataFrame:
    """(item, subroot, steps) with the steps from each node up to the root, by doubling the distance that a row spans.

    A node that is ``distance`` above another one is higher than that.  There are few of them after
    the first joins, so Spark sends them to all tasks, and it does not matter that many rows point to the same.
    """
    distance = 1
    while distance < height:
        above = links.where(F.col("height") > distance).select(
            F.col("item").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"), F.col("subroot").alias("_subroot"))
        links = materialize(links.join(above, "up", "left").select(
            "item", "height", F.col("_up").alias("up"), F.coalesce("subroot", "_subroot").alias("subroot"),
            F.concat("steps", F.coalesce("_steps", F.array().cast(STEPS))).alias("steps")))
        distance *= 2
    return links.select("item", "subroot", "steps")


def prove_rows(rows: DataFrame, group: str, order: str, keep: Sequence[str] = (), leaf: str = "leaf") -> DataFrame:
    """The columns ``keep`` with leaf, subroot (of the row's group), root and proof, for each row of ``rows``.

    ``leaf`` names the column with the digest of the row.  Leaves stand in the order of the column ``order`` in
    their group, and groups in that of their names; nulls come first, and a null group is a group.  Repeated rows are
    leaves of their own, next to each other.  Without rows the result is empty.  Other columns are not read.
    """
    source = rows.select(F.struct(*[F.col(f"`{c}`") for c in keep], F.lit(0).alias("_")).alias("item"), F.col(f"`{group}`").alias("group"),
                         F.col(f"`{order}`").alias("order"), F.col(f"`{leaf}`").alias("digest"))
    placed = with_row_number(source, [F.col("group"), F.col("order"), F.col("digest")], "n", 0)
    groups = placed.groupBy("group").agg(F.min("n").alias("first"), F.count("*").alias("size"))
    groups = with_row_number(groups, [F.col("group")], "tree", 0)
    n_groups, largest = groups.agg(F.count("*"), F.max("size")).first()
    named = groups.withColumnRenamed("group", "name")
    leaves = placed.join(named, placed["group"].eqNullSafe(named["name"])).select(
        "tree", (F.col("n") - F.col("first")).alias("place"), "size", "digest", "item")

    runs = materialize(_runs(leaves, 1))
    links, subroots, height = _climb(runs.drop("members", "level"), -(-(largest or 0) // FAN_OUT), 1)
    links = [x.withColumn("subroot", F.lit(None).cast("string")) for x in links]
    tops = subroots.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_groups).cast("long").alias("size"),
                           F.lit(height).alias("height"), "digest", "item")
    upper, roots, height = _climb(tops, n_groups, height)
    links += [x.withColumn("subroot", F.col("digest") if i == 0 else F.lit(None).cast("string")) for i, x in enumerate(upper)]
    top = roots.select("digest").first()
    root = F.lit(top[0] if top else None).cast("string")

    members = runs.select("level", "members", F.col("item").alias("run"))
    if links:
        whole = links[0]
        for x in links[1:]:
            whole = whole.unionByName(x)
        paths = _paths(materialize(whole), height)
        members = members.join(paths.withColumnRenamed("item", "run").withColumnRenamed("steps", "rest"), "run", "left")
    else:
        members = members.select("*", F.lit(None).cast("string").alias("subroot"), F.lit(None).cast(STEPS).alias("rest"))
    each = _members(members, "subroot", "rest")
    return each.select(*[F.col("item")[c].alias(c) for c in keep], F.col("digest").alias("leaf"),
                       F.coalesce("subroot", root).alias("subroot"), root.alias("root"),
                       F.concat("steps", F.coalesce("rest", F.array().cast(STEPS))).alias("proof"))


def document_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The proof of every document, and whether it still holds for a copy in which some texts were changed.

    The copy has the letters A-Z of every text in lower case whose document's CRC-32 of the id is divisible by 5.
    """
    docs = read_table(spark, base_dir, "documents").select(*FIELDS)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = [F.translate(c, letters, letters.lower()) if c == "text" else F.col(c) for c in FIELDS]
    leaves = docs.select("*", row_digest([F.col(c) for c in FIELDS]).alias("leaf"))
    leaves = leaves.select("doc_id", "source", "leaf", F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_digest(changed))
                           .otherwise(F.col("leaf")).alias("copy_leaf"))
    proved = prove_rows(leaves, "source", "doc_id", ["doc_id", "copy_leaf"])
    checked = proved.select("doc_id", "leaf", "subroot", "root", _h(siblings(F.col("proof"))).alias("proof_sha256"),
                            fold(F.col("copy_leaf"), F.col("proof")).alias("folded_root"))
    return checked.select("*", (F.col("folded_root") == F.col("root")).alias("verified"))
