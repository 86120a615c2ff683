"""A Merkle manifest of a dataset: one digest for the whole, and proofs for single records.

Records are the leaves of one tree per group, such as a language. Every eight
consecutive digests have a parent, whose digest is that of theirs in turn, up to
the group's subroot; the subroots are the leaves of one more tree, whose root
stands for the dataset. Nodes are kept as a content-addressed table: a digest
and the digests of its children.

A record is proved by walking down from the root. The digits of its rank, to
the base of eight, choose a child in each node, and the children that are not
chosen are collected. Read backwards, they lead from the record's own digest to
the root. Requests that share the digits so far travel as one row, so the top
of a tree is never read once per record.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.llm.support import stored

FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left:string,right:string>>"


def digest_of(text: Column) -> Column:
    return F.sha2(text, 256)


def record_digest(fields: Sequence[str]) -> Column:
    """Digest of a record: each field as its length in bytes, a colon and its value, or a dash if it is null."""
    values = [F.col(name).cast("string") for name in fields]
    return digest_of(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def ranked(rows: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """Number the rows of each group from 0 in the given order: adds rank, and size, the rows of the group.

    Rows are sorted over all tasks by ranges. Each range numbers its own rows,
    and a running total over ranges gives the first number of each, so a group
    of any size is numbered in parallel. Rows that tie are numbered in any order.
    """
    tied = rows.withColumn("__row", F.monotonically_increasing_id())
    keys = [F.col(group).asc_nulls_first(), *order, F.col("__row")]
    placed = stored(
        tied.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("__row").withColumn("__place", F.monotonically_increasing_id()), "ranked"
    ).withColumn("__range", F.shiftright("__place", 33))
    earlier = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(group, "__range").agg(F.count(F.lit(1)).alias("__rows"), F.min("__place").alias("__first")).select(
        F.col(group).alias("__group"), F.col("__range").alias("__of_range"),
        (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__rows").over(Window.partitionBy(group)).alias("size"),
    )
    same = F.col(group).eqNullSafe(F.col("__group")) & (F.col("__range") == F.col("__of_range"))
    return placed.join(ranges, same).withColumn("rank", F.col("__place") + F.col("__shift")).select(*rows.columns, "rank", "size")


def grow_trees(leaves: DataFrame, path: str) -> DataFrame:
    """Write the nodes above the leaves of all trees, a folder for each height, and return the roots: tree, height, digest.

    ``leaves`` has tree, rank, size and digest. A lone leaf is the root of its tree.
    """
    spark = leaves.sparkSession
    nodes = leaves.select("tree", "rank", "size", F.col("size").alias("left"), "digest")
    roots = [nodes.where("left = 1").withColumn("height", F.lit(0))]
    for height in range(1, tree_height(leaves.agg(F.max("size")).first()[0] or 1) + 1):
        child = F.struct("rank", "digest")
        grown = (
            nodes.where("left > 1").groupBy("tree", F.expr(f"rank div {FAN_OUT}").alias("parent"), "size", "left")
            .agg(F.transform(F.sort_array(F.collect_list(child)), lambda c: c["digest"]).alias("children"))
            .select("tree", F.col("parent").alias("rank"), "size", F.expr(f"(left + {FAN_OUT - 1}) div {FAN_OUT}").alias("left"), "children",
                    digest_of(F.array_join("children", "")).alias("digest"))
        )
        grown.write.parquet(f"{path}/height={height}")
        nodes = spark.read.schema(grown.schema).parquet(f"{path}/height={height}").drop("children")
        roots.append(nodes.where("left = 1").withColumn("height", F.lit(height)))
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return found.select("tree", "height", "digest")


def tree_height(size: int) -> int:
    height = 0
    while size > 1:
        size, height = -(-size // FAN_OUT), height + 1
    return height


def _beside(children: Column, digit: Column) -> Column:
    """The children that a digit does not choose, as the texts before and after the chosen one."""
    return F.struct(
        F.array_join(F.slice(children, F.lit(1), digit), "").alias("left"),
        F.array_join(F.slice(children, digit + 2, F.lit(FAN_OUT)), "").alias("right"),
    )


def descend(path: str, roots: DataFrame, requests: DataFrame) -> DataFrame:
    """Walk from the roots to the requested leaves and add ``path``: what lies beside the way, from the root down.

    ``roots`` has tree, height, digest and the path that leads to each root;
    ``requests`` has tree, rank and any other columns.
    """
    spark = roots.sparkSession
    way, top = None, roots.agg(F.max("height")).first()[0] or 0
    begins = roots.select("tree", F.lit(0).cast("long").alias("prefix"), "digest", "path", "height")
    parents = begins.where("height = 0").select("tree", "prefix", "path", F.lit(None).cast("array<string>").alias("children"))
    for height in range(top, 0, -1):
        here = begins.where(F.col("height") == height).drop("height")
        way = here if way is None else way.unionByName(here)
        nodes = spark.read.parquet(f"{path}/height={height}").groupBy("digest").agg(F.first("children").alias("children"))
        opened = way.join(nodes, "digest")
        if height == 1:
            parents = parents.unionByName(opened.select("tree", "prefix", "path", "children"))
        else:
            way = opened.select("tree", "prefix", "path", "children", F.posexplode("children").alias("digit", "digest")).select(
                "tree", (F.col("prefix") * FAN_OUT + F.col("digit")).alias("prefix"), "digest",
                F.concat("path", F.array(_beside(F.col("children"), F.col("digit")))).alias("path"),
            )
    asked = requests.withColumn("__parent", F.expr(f"rank div {FAN_OUT}"))
    parents = parents.select(F.col("tree").alias("__tree"), "prefix", "path", "children")
    digit = (F.col("rank") % FAN_OUT).cast("int")
    whole = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", F.array(_beside(F.col("children"), digit))))
    met = F.col("tree").eqNullSafe(F.col("__tree")) & (F.col("__parent") == F.col("prefix"))
    return asked.join(parents, met).select(*requests.columns, whole.alias("path"))


@dataclass(frozen=True)
class Manifest:
    """A manifest in a folder: its leaves, the subroot of each group, and the nodes above them."""

    spark: SparkSession
    path: str

    @property
    def leaves(self) -> DataFrame:
        """doc_id, tree (the group), rank, size and digest of every record."""
        return self.spark.read.parquet(f"{self.path}/leaves")

    @property
    def groups(self) -> DataFrame:
        """tree (the group), rank among the groups, size (number of groups), height of the tree and digest (the subroot)."""
        return self.spark.read.parquet(f"{self.path}/groups")

    @property
    def root(self) -> DataFrame:
        """One row with the digest of the dataset; none for an empty one."""
        return self.spark.read.parquet(f"{self.path}/root")


def write_manifest(documents: DataFrame, path: str, fields: Sequence[str] = FIELDS, group: str = "lang") -> Manifest:
    """Write the manifest of all documents to the new folder ``path``.

    Leaves are ordered by doc_id within each group, null first, and groups by
    name, null first. Documents that share an id are leaves side by side,
    ordered by digest. Columns that aren't in ``fields`` don't count. An empty
    table has no root.
    """
    leaves = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(group).cast("string").alias("tree"), record_digest(fields).alias("digest"))
    ranked(leaves, "tree", [F.col("doc_id").asc_nulls_first(), F.col("digest")]).write.parquet(f"{path}/leaves")
    manifest = Manifest(documents.sparkSession, path)
    subroots = grow_trees(manifest.leaves, f"{path}/nodes")
    groups = subroots.select(F.lit("").alias("all"), "tree", "height", "digest")
    ranked(groups, "all", [F.col("tree").asc_nulls_first()]).drop("all").write.parquet(f"{path}/groups")
    tops = manifest.groups.select(F.lit("").alias("tree"), "rank", "size", "digest")
    grow_trees(tops, f"{path}/group-nodes").write.parquet(f"{path}/root")
    return manifest


def check_documents(manifest: Manifest, documents: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Hold documents against a manifest: one row per leaf.

    Returns doc_id, leaf, subroot, root, proof (the digest of all digests beside
    the leaf's way to the root, from the leaf upwards and from left to right),
    folded_root (what that way gives for the document as it is now) and verified
    (whether that is the root). A leaf is held against the document with its id;
    if several share the id, against an unchanged one if there is one. Without
    a document, folded_root is null and verified is false.
    """
    root = manifest.root.select(F.lit("").alias("tree"), "height", "digest", F.array().cast(PATH).alias("path"))
    groups = descend(f"{manifest.path}/group-nodes", root, manifest.groups.select(
        F.lit("").alias("tree"), "rank", F.col("tree").alias("of_group"), "height", "digest"))
    starts = stored(groups.select(F.col("of_group").alias("tree"), "height", "digest", "path"), "subroots")

    now = documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), record_digest(fields).alias("now"))
    now = stored(now.groupBy("id", "now").agg(F.count(F.lit(1)).alias("documents")), "documents-now")
    leaves = manifest.leaves.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "tree", "rank", F.col("digest").alias("leaf"))
    same = now.select("id", F.col("now").alias("leaf"), F.lit(True).alias("same"))
    other = now.groupBy("id").agg(F.min("now").alias("other"))
    requests = leaves.join(same, ["id", "leaf"], "left").join(other, "id", "left").select(
        "doc_id", "tree", "rank", "leaf", F.when(F.col("same"), F.col("leaf")).otherwise(F.col("other")).alias("now"))

    upwards = F.reverse("path")
    proved = descend(f"{manifest.path}/nodes", starts, requests).select(
        "doc_id", "tree", "leaf",
        digest_of(F.array_join(F.transform(upwards, lambda beside: F.concat(beside["left"], beside["right"])), "")).alias("proof"),
        F.aggregate(upwards, F.col("now"), lambda digest, beside: digest_of(F.concat(beside["left"], digest, beside["right"]))).alias("folded_root"),
    )
    subroots = manifest.groups.select(F.col("tree").alias("of_tree"), F.col("digest").alias("subroot"))
    whole = manifest.root.select(F.col("digest").alias("root"))
    return proved.join(subroots, F.col("tree").eqNullSafe(F.col("of_tree"))).join(F.broadcast(whole)).select(
        "doc_id", "leaf", "subroot", "root", "proof", "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
    )
