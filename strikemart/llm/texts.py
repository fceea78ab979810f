"""Running vectorised Python over whole document texts, and stored intermediate tables."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strikemart.session import new_work_dir

# Texts handled at once inside a task, and about how many bytes of them; bounds the Python objects alive at any time.
ROWS_AT_ONCE, BYTES_AT_ONCE = 1024, 2_000_000


_held: dict = {}


def held(name, make: Callable):
    """The object of that name, made once and kept in this Python worker.

    Workers outlive their tasks, so asking for another name lets go of the
    object kept before: a worker has the memory of one operator at a time.
    """
    if name not in _held:
        _held.clear()
        give_back()
        _held[name] = make()
    return _held[name]


def give_back() -> None:
    """Return freed memory to the system, which allocators keep; the JVM and other workers of the executor need it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of bounded size; a text beyond the bound is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        limit = (ends[start - 1] if start else 0) + BYTES_AT_ONCE
        end = min(max(int(np.searchsorted(ends, limit, "right")), start + 1), start + ROWS_AT_ONCE)
        yield batch.slice(start, end - start)
        start = end


def text_or_empty(column: str = "text") -> Column:
    """The text, a null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def map_texts(
    docs: DataFrame,
    fn: Callable[[list[str], pa.RecordBatch], Sequence[Sequence]],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Adds columns computed from whole texts to the `keep` columns of every document.

    `fn` gets a list of texts (null as empty) and the kept columns of the same
    rows, and returns one sequence per field of `schema`. Other columns of
    `docs` are pruned before the scan, so their names cannot clash.
    """
    rows = docs.select(*keep, text_or_empty().alias("__text"))
    out = StructType(rows.select(*keep).schema.fields + StructType.fromDDL(schema).fields)
    names = list(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(out)
        for batch in batches:
            for part in parts(batch, len(names)):
                made = fn(part.column(len(names)).to_pylist(), part)
                arrays = [part.column(i) for i in range(len(names))]
                arrays += [pa.array(v, types.field(len(names) + i).type) for i, v in enumerate(made)]
                yield pa.RecordBatch.from_arrays(arrays, names=types.names)
        give_back()

    return rows.mapInArrow(run, out)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written once to a new folder under the shared checkpoint folder and read back.

    Later steps read the files, so losing an executor never repeats the work before.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def where_text(docs: DataFrame, accepts: Callable[[list[str]], Sequence[bool]]) -> DataFrame:
    """The rows whose text (null as empty) is accepted, each judged by itself, all columns unchanged."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, place):
                yield part.filter(pa.array(accepts([t or "" for t in part.column(place).to_pylist()]), pa.bool_()))
        give_back()

    return docs.mapInArrow(run, docs.schema)


def one_of_each(docs: DataFrame, kept: DataFrame, text_sha256: Column) -> DataFrame:
    """One row for each (doc_id, text_sha256) of `kept`, all columns unchanged.

    `text_sha256` is the hexadecimal digest of a row's text. A null doc_id
    matches null; of rows with the same doc_id and digest one stays.
    """
    # Digests have one length, and a null doc_id adds nothing, so different rows never share a key.
    key = lambda digest: F.concat_ws(":", digest, F.col("doc_id").cast("string")).alias("__row")
    chosen = docs.select("*", key(text_sha256)).join(kept.select(key(F.col("text_sha256"))), "__row", "left_semi")
    return chosen.dropDuplicates(["__row"]).select(*docs.columns)
