"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is a weighted set: each distinct shingle of five words weighs 1 plus
the whole binary logarithm of its count. Darts fall evenly over the plane of
(shingle, weight) and rank; where they fall depends only on a hash, so two
documents share the darts of the region that both cover. For each of
`COORDINATES` coordinates a document keeps the dart of lowest rank that hits
its region. Two documents keep the same one with a probability equal to their
weighted Jaccard similarity. Darts are thrown by growing ranges of rank until
every coordinate is hit, so long documents need few ranges and the number of
darts hardly depends on length.

Coordinates are joined in bands. Documents that share a band are compared
exactly on their weighted sets, first with the first document of the band, then
those outside its class with the others there, so that a large group of copies
costs one comparison per member. Links of at least `SIMILARITY` form the classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from strikemart.llm.components import components
from strikemart.llm.shingles import mix, shingle_hashes
from strikemart.llm.texts import give_back, map_texts, one_of_each, stored, text_or_empty

SIMILARITY = 0.8
BANDS = 24
ROWS = 6
COORDINATES = BANDS * ROWS
# Documents of one band that are compared at once with others inside a task, about.
BLOCK_ROWS = 256

_SEED = np.uint64(0xA0761D6478BD642F)
# The first range of rank is [0, 2**_FIRST); each later one doubles the reach.
_FIRST = -7


def weighted_cells(text: str) -> np.ndarray:
    """One hash per unit of weight of every distinct shingle."""
    shingles, count = np.unique(shingle_hashes(text), return_counts=True)
    if not len(shingles) or count.max() == 1:
        return shingles
    weight = np.floor(np.log2(count)).astype(np.int64) + 1
    unit = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    shingles = np.repeat(shingles, weight)
    return np.where(unit == 0, shingles, mix(shingles + unit.astype(np.uint64) * _SEED))


@lru_cache(maxsize=64)
def _poisson(mean: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, ... darts in a range where `mean` are expected."""
    k = np.arange(1, int(mean + 12 * np.sqrt(mean) + 24))
    return np.cumsum(np.exp(np.concatenate([[-mean], -mean + np.cumsum(np.log(mean / k))])))


def _darts(cells: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Rank and hash of every dart in one range of rank over the cells."""
    low = 0.0 if level == 0 else 2.0 ** (_FIRST + level - 1)
    width = 2.0**_FIRST if level == 0 else low
    seed = mix(cells ^ mix(np.full(1, level + 1, np.uint64)))
    count = np.searchsorted(_poisson(width), (seed >> np.uint64(11)) * 2.0**-53)
    hit = count > 0
    seed, count = seed[hit], count[hit]
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    dart = mix(np.repeat(seed, count) + (nth.astype(np.uint64) + np.uint64(1)) * _SEED)
    return low + width * ((mix(dart ^ _SEED) >> np.uint64(11)) * 2.0**-53), dart


def signature(cells: np.ndarray) -> np.ndarray:
    """The hash of the lowest dart at every coordinate (none for a document without words)."""
    kept = np.zeros(COORDINATES, np.uint64)
    if not len(cells):
        return kept[:0]
    hit, level = np.zeros(COORDINATES, bool), 0
    while not hit.all():
        rank, dart = _darts(cells, level)
        place = (dart % np.uint64(COORDINATES)).astype(np.int64)
        order = np.argsort(-rank)
        order = order[~hit[place[order]]]  # earlier ranges hold the lower ranks
        kept[place[order]] = dart[order]  # of several at one place the last, lowest one stays
        hit[place[order]] = True
        level += 1
    return kept


def band_keys(kept: np.ndarray) -> np.ndarray:
    """One key per band of the signature."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64) * _SEED
    for row in kept.reshape(-1, ROWS).T if len(kept) else ():
        key = mix(key ^ row)
    return key.view(np.int64) if len(kept) else kept.view(np.int64)


def sketch(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per document: the `keep` columns, digest of its whole signature, bands (array<long>) and cells (array<int>, 32-bit hashes)."""

    def run(texts, _):
        cells = [weighted_cells(t) for t in texts]
        kept = [signature(c) for c in cells]
        small = [np.unique((c >> np.uint64(32)).astype(np.uint32)).view(np.int32) for c in cells]
        return [xxh3_128_digest(k.tobytes()) for k in kept], [band_keys(k) for k in kept], small

    return map_texts(docs, run, "digest binary, bands array<long>, cells array<int>", keep)


def _similar(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Pairs (a, b) with `similar`: whether their weighted Jaccard similarity reaches the threshold."""
    left = cells.select(F.col("node").alias("a"), F.col("cells").alias("cells_a"))
    right = cells.select(F.col("node").alias("b"), F.col("cells").alias("cells_b"))
    shared = F.size(F.array_intersect("cells_a", "cells_b"))
    total = F.size("cells_a") + F.size("cells_b") - shared
    return pairs.join(right, "b").join(left, "a").select("a", "b", (shared >= SIMILARITY * total).alias("similar"))


def _blocks(rows: DataFrame, side: str) -> DataFrame:
    """The documents of each band in arrays of about `BLOCK_ROWS`."""
    sizes = rows.groupBy("band").agg(F.count("*").alias("n"))
    dealt = rows.join(sizes, "band").withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK_ROWS)))
    return dealt.groupBy("band", "block").agg(F.collect_list(F.struct("node", "class", "cells")).alias(side)).drop("block")


def _shared(a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
    """How many cells each document of one block shares with each of another."""
    rows, cells = zip(*((np.repeat(np.arange(len(x)), x.value_lengths().to_numpy()), x.flatten().to_numpy()) for x in (a, b)))
    common = np.intersect1d(*cells)
    out = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, len(common), 4096):
        part = common[start : start + 4096]
        sides = []
        for x, row, cell in zip((a, b), rows, cells):
            at = np.minimum(np.searchsorted(part, cell), len(part) - 1)
            hit = part[at] == cell
            held = np.zeros((len(x), len(part)), np.float32)
            held[row[hit], at[hit]] = 1
            sides.append(held)
        out += sides[0] @ sides[1].T
    return out


def _links_in_blocks(outside: DataFrame, others: DataFrame) -> DataFrame:
    """Links (a, b) between documents of different classes that share a band.

    Documents are compared block by block inside a task, so that only links,
    never all pairs, become rows, and no task holds a whole band.
    """

    def run(batches):
        for batch in batches:
            links = set()
            for left, right in zip(batch.column(0), batch.column(1)):
                a, b = left.values, right.values
                shared = _shared(a.field("cells"), b.field("cells"))
                size_a, size_b = (x.field("cells").value_lengths().to_numpy() for x in (a, b))
                near = shared >= SIMILARITY * (size_a[:, None] + size_b - shared)
                near &= a.field("class").to_numpy()[:, None] != b.field("class").to_numpy()
                i, j = np.nonzero(near)
                x, y = a.field("node").to_numpy()[i], b.field("node").to_numpy()[j]
                links.update(zip(np.minimum(x, y).tolist(), np.maximum(x, y).tolist()))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])
        give_back()

    met = _blocks(outside, "left").join(_blocks(others, "right"), "band").select("left", "right")
    return met.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id of its class) and links.

    `links` counts the links found between the document's text and others of its
    class; a text alone in its class, however often it is repeated, has 0.
    A null text counts as empty; all texts without words are one class. Rows
    without doc_id count as one document each and share a class only with
    documents that have the same signature. Repeated rows are all returned.
    """
    return _classified(docs, ["doc_id"])


def _classified(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The `keep` columns of every document, doc_id among them, with class_id and links."""
    sketches = stored(sketch(docs, keep), "sketches")
    # Documents with equal signatures are one node from here on, named by the smallest doc_id.
    nodes = stored(sketches.groupBy("digest", "bands").agg(F.min("doc_id").alias("node")), "nodes")
    banded = nodes.where("node is not null").select("node", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(banded.join(heads, "band"), "bands")
    # The nodes that share a band grow with the corpus, so they are never broadcast.
    in_bands = members.select("node").distinct().hint("merge")
    cells = stored(
        sketches.join(in_bands, sketches["doc_id"] == in_bands["node"], "left_semi").select(F.col("doc_id").alias("node"), "cells"),
        "cells",
    )

    pairs = members.where("node != head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    compared = stored(_similar(pairs, cells), "links")
    links = compared.where("similar").select("a", "b")
    classes = components(links)

    apart = (
        compared.where("not similar")
        .join(classes.select(F.col("node").alias("a"), F.col("component").alias("of_head")), "a", "left")
        .join(classes.select(F.col("node").alias("b"), F.col("component").alias("of_node")), "b", "left")
        .where("coalesce(of_head, a) != coalesce(of_node, b)")
        .select(F.col("a").alias("head"), F.col("b").alias("node"))
    )
    # Members of a band outside the class of its head, with all members of the same band but the head.
    outside = members.join(apart, ["head", "node"]).select("band", "node")
    others = members.where("node != head").join(outside.select("band").distinct(), "band", "left_semi").select("band", "node")
    named = cells.join(classes, "node", "left").select("node", F.coalesce("component", "node").alias("class"), "cells")
    found = stored(_links_in_blocks(outside.join(named, "node"), others.join(named, "node")), "more-links")
    if not found.isEmpty():
        links = links.union(found).distinct()
        classes = components(links)

    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    known = (
        nodes.join(classes, "node", "left")
        .join(ends, "node", "left")
        .select("digest", F.coalesce("component", "node").alias("class_id"), F.coalesce("links", F.lit(0).cast("long")).alias("links"))
    )
    return sketches.select(*keep, "digest").join(known, "digest").select(*keep, "class_id", "links")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class of near-duplicates, the one with the smallest doc_id, all columns unchanged.

    Rows are told apart by numbers of their own, so null or repeated doc_ids never
    mix up classes. A row without doc_id stays only if no other of its class has one.
    """
    text_sha256 = F.sha2(text_or_empty(), 256)
    # The numbers are written with the sketches and never made again.
    rows = docs.select(F.monotonically_increasing_id().alias("doc_id"), F.col("doc_id").alias("id"), text_sha256.alias("text_sha256"), "text")
    found = _classified(rows, ["doc_id", "id", "text_sha256"])
    first = found.groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_sha256")).alias("first"))
    return one_of_each(docs, first.select(F.col("first.id").alias("doc_id"), "first.text_sha256"), text_sha256)
