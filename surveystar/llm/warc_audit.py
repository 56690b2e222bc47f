"""Fixity audit of archived web records (WARC) by hash trees.

Every record is hashed. Its byte offset places it in a range of its archive file, ranges nest
in ranges sixteen times as long, and each range's hash covers the hashes within, in order. Two
replicas are compared from the root down, following only branches whose hashes differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.session import stored

LEAF_BITS = 16
FAN_BITS = 4


def hash_records(records: DataFrame, archive: str = "archive", offset: str = "offset", record: str = "record") -> DataFrame:
    """``archive``, ``offset``, ``length`` and ``digest`` (SHA-256) of each record.

    Rows without an archive or offset cannot be placed and take no part. A null record has a
    null length and digest, and so differs from an empty one. Repeated rows count once.
    """
    return (records.where(F.col(archive).isNotNull() & F.col(offset).isNotNull())
            .select(F.col(archive).alias("archive"), F.col(offset).cast("long").alias("offset"),
                    F.octet_length(record).alias("length"), F.sha2(F.col(record), 256).alias("digest")))


def _parents(nodes: DataFrame) -> DataFrame:
    """The ranges that the nodes lie in, each with a hash over their hashes in order."""
    children = F.array_join(F.transform(F.array_sort(F.collect_set(F.struct("node", "digest"))),
                                        lambda x: F.concat_ws(" ", x["node"], F.coalesce(x["digest"], F.lit("null")))), "\n")
    return nodes.groupBy("archive", "parent").agg(F.sha2(children, 256).alias("digest")).withColumnRenamed("parent", "node")


def hash_tree(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """The levels of the tree, from the records up: ``archive``, ``node``, ``parent``, ``digest``."""
    tree = [hashes.select("archive", F.col("offset").alias("node"), F.shiftright("offset", LEAF_BITS).alias("parent"), "digest")]
    for _ in range(levels):
        tree.append(stored(_parents(tree[-1]).withColumn("parent", F.shiftright("node", FAN_BITS)), "tree"))
    return tree


def audit(original: DataFrame, replica: DataFrame, **columns: str) -> DataFrame:
    """The records that differ between two replicas: ``archive``, ``offset``, the length and
    digest in each (null where it lacks the record), and ``status``: ``changed``, ``missing``
    or ``extra``, seen from the replica.

    ``columns`` names the columns ``archive``, ``offset`` and ``record``. Equal replicas, or
    two empty ones, give no rows.
    """
    sides = [stored(hash_records(df, **columns), "hashes") for df in (original, replica)]
    last = max(df.agg(F.max("offset")).first()[0] or 0 for df in sides)
    levels = 1 + max(0, -(-((last >> LEAF_BITS).bit_length()) // FAN_BITS))
    trees = [hash_tree(df, levels) for df in sides]

    suspect = None
    for ours, theirs in zip(reversed(trees[0][1:]), reversed(trees[1][1:])):
        a, b = (df if suspect is None else df.join(suspect, ["archive", "parent"], "left_semi") for df in (ours, theirs))
        a, b = a.select("archive", "node", F.col("digest").alias("one")), b.select("archive", "node", F.col("digest").alias("two"))
        suspect = stored(a.join(b, ["archive", "node"], "full").where(~F.col("one").eqNullSafe(F.col("two")))
                         .select("archive", F.col("node").alias("parent")), "suspect")

    def within(df: DataFrame, side: str) -> DataFrame:
        found = df.withColumn("parent", F.shiftright("offset", LEAF_BITS)).join(suspect, ["archive", "parent"], "left_semi").distinct()
        return found.select("archive", "offset", F.col("length").alias(f"{side}_length"), F.col("digest").alias(f"{side}_digest"), F.lit(True).alias(side))

    both = within(sides[0], "original").join(within(sides[1], "replica"), ["archive", "offset"], "full")
    differs = ~F.col("original").eqNullSafe(F.col("replica")) | ~F.col("original_digest").eqNullSafe(F.col("replica_digest"))
    status = F.when(F.col("replica").isNull(), "missing").when(F.col("original").isNull(), "extra").otherwise("changed")
    return both.where(differs).withColumn("status", status).drop("original", "replica")
