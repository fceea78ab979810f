"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once. The top bits of the hash choose one of
`BINS` bins, which keeps its smallest hash. An empty bin borrows from a bin
drawn at random by a hash of (bin, attempt), again until a filled one is hit, so
that two documents borrow alike (optimal densification). Only the `BITS` low
bits of each bin are stored, as hexadecimal text; the share of bins that agree
by chance alone is taken out of the likeness again.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikemart.llm.shingles import mix, shingle_hashes
from strikemart.llm.texts import map_texts, text_or_empty

BINS = 512
BITS = 4
_ATTEMPTS = 4096


@lru_cache(maxsize=1)
def _drawn() -> np.ndarray:
    """For each attempt (row) the bin from which each empty bin (column) tries to borrow."""
    cells = np.arange(_ATTEMPTS * BINS, dtype=np.uint64) + np.uint64(1)
    return (mix(cells) % np.uint64(BINS)).astype(np.int16).reshape(_ATTEMPTS, BINS)


def _filled(value: np.ndarray, full: np.ndarray) -> np.ndarray:
    """The bins with the empty ones filled from full ones."""
    empty, start = np.flatnonzero(~full), 0
    out = value.copy()
    step = max(8, 2 * BINS // int(full.sum()))
    while len(empty) and start < _ATTEMPTS:
        source = _drawn()[start : start + step, empty]
        hit = full[source]
        found = hit.any(axis=0)
        first = source[hit.argmax(axis=0), np.arange(len(empty))]
        out[empty[found]] = value[first[found]]
        empty, start = empty[~found], start + step
    if len(empty):  # so few full bins that no draw has hit one: the next full bin in the circle
        filled = np.flatnonzero(full)
        out[empty] = value[filled[np.searchsorted(filled, empty) % len(filled)]]
    return out


def bins(text: str) -> np.ndarray:
    """The stored bits of each bin; no bins for a text without words."""
    h = np.sort(shingle_hashes(text))
    if not len(h):
        return np.zeros(0, np.uint8)
    place = (h // np.uint64(2**64 // BINS)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    value, full = np.zeros(BINS, np.uint8), np.zeros(BINS, bool)
    value[place[first]] = (h[first] % np.uint64(2**BITS)).astype(np.uint8)
    full[place[first]] = True
    return value if full.all() else _filled(value, full)


def packed(values: np.ndarray) -> str:
    """Bins as hexadecimal text, two to a byte."""
    return (values[::2] << BITS | values[1::2]).tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of shingles in common, 0 to 1; two texts without words are alike, one without is unlike any other."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    chance = 2.0**-BITS
    return max(0.0, (float(np.mean(a == b)) - chance) / (1 - chance))


def fingerprint(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and fingerprint, empty for a null text or one without words."""
    return map_texts(docs, lambda texts, _: [[packed(bins(t)) for t in texts]], "fingerprint string")


def with_next_document(docs: DataFrame) -> DataFrame:
    """Documents dealt into ordered ranges of doc_id, each range followed by a copy of the next one's first row.

    Returns (bucket, borrowed, doc_id, text), partitioned by bucket and sorted.
    Rows come in the order of doc_id, then text; rows without doc_id are last,
    and the last row of all is followed by the first. Only doc_id is read to
    find the ranges, and each text is moved once.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = float(2**63)
    rows = docs.select("doc_id", text_or_empty().alias("text")).withColumn("at", F.coalesce(F.col("doc_id").cast("double"), F.lit(last)))
    cuts = sorted(set(rows.approxQuantile("at", [i / n for i in range(n)], 1 / (4 * n))))
    splits = [-float("inf"), *cuts[1:], float("inf")]
    if len(splits) > 2:
        dealt = Bucketizer(splits=splits, inputCol="at", outputCol="b").transform(rows).withColumn("bucket", F.col("b").cast("int"))
    else:
        dealt = rows.withColumn("bucket", F.lit(0))
    dealt = dealt.select("bucket", "doc_id", "text")
    # One id per range: as many rows as there are partitions.
    heads = dealt.groupBy("bucket").agg(F.min("doc_id").alias("head"))
    firsts = (
        dealt.join(F.broadcast(heads.withColumnRenamed("bucket", "of")), (F.col("bucket") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("head")))
        .groupBy("bucket", "doc_id")
        .agg(F.min("text").alias("text"))
    )
    borrowed = firsts.select(F.pmod(F.col("bucket") - 1, F.lit(len(splits) - 1)).alias("bucket"), F.lit(True).alias("borrowed"), "doc_id", "text")
    own = dealt.select("bucket", F.lit(False).alias("borrowed"), "doc_id", "text")
    return own.union(borrowed).repartitionById(n, F.col("bucket")).sortWithinPartitions("bucket", "borrowed", F.col("doc_id").asc_nulls_last(), "text")


def edit_robustness(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited document and its neighbour from the document itself.

    The edited text is the document with its last half (floor(n / 2) code
    points) replaced by as many first code points of the next document, or all
    it has. Per document: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, and the likeness of its fingerprint to the edited
    text's (near_edited) and the next document's (near_next).
    A null text counts as empty; a single document is its own next one.
    """
    ordered = with_next_document(docs)
    id_type = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compared(row, following):
        (i, text, own), (_, after, other) = row, following
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        changed = bins(edited)
        return i, len(text), sha256(edited.encode()).hexdigest(), packed(own), packed(changed), likeness(own, changed), likeness(own, other)

    def run(batches):
        before, at = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, made = batch.slice(start, 256), []
                for bucket, borrowed, i, text in zip(*(c.to_pylist() for c in part.columns)):
                    row = (i, text, bins(text))
                    if before is not None and at == bucket:
                        made.append(compared(before, row))
                    before, at = (None if borrowed else row), bucket
                if made:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names=names)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    names, types = arrow.names, arrow.types
    return ordered.mapInArrow(run, schema)
