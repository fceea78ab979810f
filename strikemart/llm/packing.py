"""Packing documents into fixed-length token sequences with a controlled mixture of sources.

Each source is a queue of documents. Deficit round-robin fills one window of
`WINDOW` tokens after another: per window a source earns tokens in proportion to
its target share and sends its next documents as long as they fit its balance;
what is left over is carried to the next window. A document therefore belongs to
the first window at which its source has earned all tokens up to the document's
end. That needs only running totals per source, which are summed inside each
partition first and then across partitions, so balances carry over partitions
without any task seeing a whole queue.

The documents of a window are joined up and cut every `LENGTH` tokens; only the
last sequence of a window needs padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strikemart.llm.bpe import load
from strikemart.llm.texts import give_back, parts, stored, text_or_empty
from strikemart.session import new_work_dir

LENGTH = 1024
WINDOW = 256 * LENGTH
END_OF_DOCUMENT = 0


def tokenised(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text, written once to the shared folder.

    Per document: doc_id, source (null as empty), tokens (binary, 16-bit or, for
    larger vocabularies, 32-bit numbers), n_tokens, part (the partition that
    wrote it) and before (tokens of the same source earlier in that partition).
    """
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), text_or_empty().alias("text"))

    def run(batches):
        bpe = load(vocabulary)
        kind = np.uint16 if len(bpe.token_bytes) <= 2**16 else np.uint32
        sent = defaultdict(int)
        for batch in batches:
            for part in parts(batch, 2):
                ids = [np.append(i, END_OF_DOCUMENT).astype(kind) for i in bpe.encode(part.column(2).to_pylist())]
                before = []
                for source, i in zip(part.column(1).to_pylist(), ids):
                    before.append(sent[source])
                    sent[source] += len(i)
                made = [pa.array([i.tobytes() for i in ids], pa.binary()), pa.array([len(i) for i in ids], pa.int64()), pa.array(before, pa.int64())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *made], names=["doc_id", "source", "tokens", "n_tokens", "before"])
        give_back()

    kind = dict(docs.dtypes)["doc_id"]
    found = rows.mapInArrow(run, f"doc_id {kind}, source string, tokens binary, n_tokens long, before long")
    path = new_work_dir(docs.sparkSession, "tokens")
    found.withColumn("part", F.spark_partition_id()).write.option("compression", "lz4").parquet(path)
    return docs.sparkSession.read.parquet(path)


def windows(tokens: DataFrame, shares: DataFrame | None = None) -> DataFrame:
    """The tokenised documents with `window` and their place in it (`queue_end`: tokens of the source up to their end).

    `shares` (source, share) states the target proportions and needs every
    source; by default they are the sources' proportions in the corpus, so that
    all queues run out together.
    """
    totals = tokens.groupBy("source", "part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    if shares is None:
        share = totals.groupBy("source").agg(F.sum("n").alias("n"))
        shares = share.crossJoin(share.agg(F.sum("n").alias("total"))).select("source", (F.col("n") / F.col("total")).alias("share"))
    else:
        shares = shares.select(F.coalesce("source", F.lit("")).alias("source"), "share")
        if missing := totals.join(shares.where("share > 0"), "source", "left_anti").select("source").distinct().limit(10).collect():
            raise ValueError(f"no share for the sources {sorted(r[0] for r in missing)}")
    # Written first, so that its size is known and the tokens are not shuffled for it while it is small.
    placed = tokens.join(stored(base.join(shares, "source"), "queues"), ["source", "part"])
    end = F.col("base") + F.col("before") + F.col("n_tokens")
    return placed.select(
        F.greatest(F.ceil(end / (F.col("share") * WINDOW)) - 1, F.lit(0)).alias("window"),
        "source",
        end.alias("queue_end"),
        "doc_id",
        "tokens",
        "n_tokens",
    )


def pack(
    docs: DataFrame,
    vocabulary: str,
    shares: DataFrame | None = None,
    column: str = "ids array<int>",
    of_ids: Callable[[pa.ListArray], pa.Array] = lambda ids: ids,
) -> DataFrame:
    """All documents cut into pieces of packed sequences.

    Per piece: doc_id, start (tokens of the document before it), length, ids
    (array<int>, its token ids), doc_tokens, sequence_id and offset (its place
    in the sequence). The ids of a sequence's pieces, joined up by offset, are
    the training sequence. A null or empty text is its end token alone; repeated
    rows are packed each.

    `of_ids` may turn the ids into another `column` (name and type) inside the
    task that made them, for readers who need no ids.
    """
    spark = docs.sparkSession
    tokens = tokenised(docs, vocabulary)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = windows(tokens, shares)
    dealt = placed.repartitionById(n, F.pmod("window", F.lit(n)).cast("int")).sortWithinPartitions("window", "source", "queue_end")
    kind = dict(docs.dtypes)["doc_id"]
    out = StructType.fromDDL(f"doc_id {kind}, start long, length long, {column}, doc_tokens long, sequence_id long, offset long")

    def run(batches):
        types = to_arrow_schema(out)
        now, at = None, 0
        for batch in batches:
            for part in parts(batch, batch.schema.get_field_index("tokens")):
                ids, made = [], []
                for row, (window, binary, count) in enumerate(zip(*(part.column(c).to_pylist() for c in ("window", "tokens", "n_tokens")))):
                    if window != now:
                        now, at = window, 0
                    ids.append(np.frombuffer(binary, np.uint16 if len(binary) == 2 * count else np.uint32).astype(np.int32))
                    start = 0
                    while start < count:
                        sequence, offset = divmod(at, LENGTH)
                        length = min(LENGTH - offset, count - start)
                        # A window has far fewer than 2**24 sequences, so ids of different windows never meet.
                        made.append((row, start, length, count, (window << 24) + sequence, offset))
                        start, at = start + length, at + length
                row, start, length, count, sequence, offset = np.array(made, np.int64).T
                # The pieces follow each other as the tokens do.
                ends = pa.array(np.append(0, np.cumsum(length)), pa.int32())
                pieces = of_ids(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))))
                arrays = [part.column("doc_id").take(pa.array(row)), start, length, pieces, count, sequence, offset]
                yield pa.RecordBatch.from_arrays([pa.array(a) if isinstance(a, np.ndarray) else a.cast(t) for a, t in zip(arrays, types.types)], names=types.names)
        give_back()

    return dealt.mapInArrow(run, out)
