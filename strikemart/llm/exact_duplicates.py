"""Exact deduplication with an extendible-hash index on shared files.

Texts are equal when they are identical after lower-casing A to Z. Every text
has a 64-bit hash as its key, whose leading bits choose a slot of a directory.
The directory doubles as long as a bucket holds more than `BUCKET_ENTRIES` keys,
which splits the overfull buckets and leaves the others shared by several slots.

The directory sends each document to the bucket that its key belongs to. A
bucket is one range of keys, and one task owns it. There, documents with the same
key form a chain and are told apart by the bytes of their texts. The owner writes
what it found to its file of the index.

A key that holds a large share of all documents is dealt to several tasks. Each
chains its own documents; then one text from each of them is compared with the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikemart.llm.texts import one_of_each, stored, text_or_empty

# Distinct keys that a bucket holds before it is split.
BUCKET_ENTRIES = 250
# The directory has at most 2**MAX_DEPTH slots, so that every task can hold it; beyond that, buckets grow.
MAX_DEPTH = 20
# Documents of one key that go to one task: this many, or this share of all documents if that is more.
CHAIN_ROWS, CHAIN_SHARE = 1000, 1e-5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(column: str = "text") -> Column:
    """The text with A to Z lower-cased, a null as empty; other letters keep their case."""
    text = text_or_empty(column)
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def slot(key: Column, depth: int) -> Column:
    """The directory slot of a key: its leading `depth` bits."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def directory(keys: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """The directory (slot, bucket, local_depth) of distinct keys and its global depth.

    Keys are counted once, by their slot in the largest directory. A bucket is a
    slot that is not overfull, at the first depth where that holds.
    """
    finest = keys.groupBy(slot(F.col("key"), MAX_DEPTH).alias("finest")).agg(F.count("*").alias("n"))
    levels = finest.select("n", "finest", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("local_depth"))
    prefix = F.expr(f"shiftright(finest, {MAX_DEPTH} - local_depth)").alias("prefix")
    loads = stored(levels.groupBy("local_depth", prefix).agg(F.sum("n").alias("n")), "loads")
    overfull = F.col("n") > bucket_entries
    split = loads.where(overfull).select((F.col("local_depth") + 1).alias("local_depth"), F.col("prefix").alias("parent"))
    halves = loads.withColumn("parent", F.shiftright("prefix", 1)).join(split, ["local_depth", "parent"], "left_semi")
    settled = loads.where("local_depth = 0").union(halves.select(*loads.columns)).where(~overfull | (F.col("local_depth") == MAX_DEPTH))
    buckets = stored(settled, "buckets")
    depth = buckets.agg(F.max("local_depth")).first()[0] or 0
    first = F.expr(f"shiftleft(prefix, {depth} - local_depth)")
    slots = F.sequence(first, first + F.expr(f"shiftleft(1L, {depth} - local_depth)") - 1)
    return buckets.select(F.explode(slots).alias("slot"), first.alias("bucket"), "local_depth"), depth


def build_index(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The index: bucket, key, part, doc_id, keep_id, group_size, kept and text_sha256 of every document.

    `part` is null but for keys that are dealt to several tasks. There, keep_id,
    group_size and kept hold for that part alone, and `text` has the text of the
    row that is kept; elsewhere it is null.
    """
    text = normalised()
    keys = stored(docs.select(F.xxhash64(text).alias("key")).groupBy("key").agg(F.count("*").alias("n")), "keys")
    slots, depth = directory(keys, bucket_entries)
    chain = max(CHAIN_ROWS, int((keys.agg(F.sum("n")).first()[0] or 0) * CHAIN_SHARE))
    # No more than 1 / CHAIN_SHARE keys can have so many documents, so the list is short enough for every task.
    frequent = keys.where(F.col("n") > chain).select("key", F.ceil(F.col("n") / chain).alias("parts"))

    rows = docs.select("doc_id", text.alias("text")).withColumn("key", F.xxhash64("text"))
    sent = rows.withColumn("slot", slot(F.col("key"), depth)).join(F.broadcast(slots.select("slot", "bucket")), "slot")
    sent = sent.join(F.broadcast(frequent), "key", "left").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    owned = sent.select("bucket", "part", "key", "text", "doc_id").repartition("bucket", "part")
    order = Window.partitionBy("bucket", "part", "key", "text").orderBy(F.desc_nulls_last("doc_id"))
    equal = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    chained = owned.select(
        "*", F.first("doc_id").over(equal).alias("keep_id"), F.count("*").over(equal).alias("group_size"), (F.row_number().over(order) == 1).alias("kept")
    )
    return stored(chained.withColumn("text_sha256", F.sha2("text", 256)).withColumn("text", F.when(F.expr("part is not null and kept"), F.col("text"))), "text-index")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest doc_id is kept; rows without doc_id
    are kept only if no equal text has one. A row repeated with the same doc_id
    and text is returned each time and kept once. A null text counts as empty.
    """
    index = build_index(docs)
    # The texts of the frequent keys, one from each part, compared byte by byte.
    whole = index.where("text is not null").groupBy("key", "text").agg(F.max("keep_id").alias("last"), F.sum("group_size").alias("size"))
    whole = whole.select("key", F.sha2("text", 256).alias("text_sha256"), "last", "size")
    return index.drop("text").join(F.broadcast(whole), ["key", "text_sha256"], "left").select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("keep_id")).otherwise(F.col("last")).alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"),
        F.expr("kept and (size is null or doc_id <=> last)").alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, all columns unchanged."""
    return one_of_each(docs, exact_duplicates(docs).where("kept"), F.sha2(normalised(), 256))
