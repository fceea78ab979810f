"""The trie of conversation prefixes: who shares which beginning, and what storing it once saves.

Conversations are sorted by the digests of their turns, so those with a common
beginning are neighbours however many they are, and equal parts of the data go
to every task. A task gives each distinct prefix a slot in flat arrays by a
minimal perfect hash, scatters its counts there, and adds them up through the
slots of the parents, deepest first. Only the prefixes at the two ends of its
range can go on in another task. They are handed on unfinished and folded in the
same way, `FAN_IN` tasks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikemart.llm.texts import stored

DIGEST = 32  # characters of a turn's digest
FAN_IN = 1024
# Turns held at once inside a task, and ids in one piece of a long list of conversations.
TURNS_AT_ONCE, IDS_AT_ONCE = 300_000, 50_000
NO_IDS = sha256(b"").hexdigest()

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
FIELDS = ["low", "high", "up_low", "up_high", "depth", "conv_id", "bytes", "first", "last", *SUMS]
SHARD = f"kind string, shard int, {', '.join(f'{name} long' for name in FIELDS)}, parent_conv_id long, ends string"


def turn_lists(conversations: DataFrame) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text): conv_id and turns, an array of (digest, bytes).

    Turns are in order of `turn`, null first, and equal ones in order of their
    digests. A null role or text counts as empty. Repeated rows are repeated
    turns. Rows without conv_id belong to no conversation. Texts stay where they
    are; `bytes` is the length of the text in UTF-8.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    rows = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t.digest.alias("digest"), t.bytes.alias("bytes"))).alias("turns"))


def slots(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for each row of `keys` (two columns) and the number of slots: equal rows share one, and none is empty.

    Every round hashes the keys left to places. A place whose keys are all equal
    becomes the next slot; the others are hashed anew.
    """
    found, used, left, turn = np.empty(len(keys), np.int64), 0, np.arange(len(keys)), 1
    while len(left):
        low, high = keys[left].view(np.uint64).T
        mixed = (low ^ (high + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
        place = ((mixed >> np.uint64(20)) % np.uint64(2 * len(left))).astype(np.int64)
        owner = np.full(2 * len(left), -1)
        owner[place] = left
        clashes = (keys[owner[place]] != keys[left]).any(1)
        owner[place[clashes]] = -1
        settled = owner[place] >= 0
        found[left[settled]] = used + (np.cumsum(owner >= 0) - 1)[place[settled]]
        used += int((owner >= 0).sum())
        left, turn = left[~settled], turn + 1
    return found, used


def fold(rows: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """One row per distinct prefix with its sums, and which of them are finished.

    A row is a prefix (`low`, `high`: its digest; `up_low`, `up_high`: its
    parent's), or part of one. It may go on elsewhere if it is on the `first` or
    `last` path of the range that the rows cover.
    """
    n = len(rows["depth"])
    keys = np.stack([np.concatenate([rows[a], rows[b]]) for a, b in (("low", "up_low"), ("high", "up_high"))], 1)
    both, size = slots(keys)
    slot, one = both[:n], np.empty(size, np.int64)
    one[slot] = np.arange(n)
    out = {name: values[one] for name, values in rows.items()}
    for name in [*SUMS, "first", "last"]:
        out[name] = np.zeros(size, np.int64)
        np.add.at(out[name], slot, rows[name])
    np.minimum.at(out["conv_id"], slot, rows["conv_id"])
    parent = both[n:][one]
    done = (out["first"] == 0) & (out["last"] == 0)
    order = np.argsort(-out["depth"], kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(out["depth"][order])) + 1):
        level = level[done[level]]
        out["n_leaves"][level] += out["n_children"][level] == 0
        out["saved_tokens"][level] += (out["n_convs"][level] - 1) * out["bytes"][level]
        below = level[out["depth"][level] > 0]
        for name, values in (("n_children", 1), ("n_leaves", out["n_leaves"][below]), ("saved_tokens", out["saved_tokens"][below])):
            np.add.at(out[name], parent[below], values)
    out["parent_conv_id"] = np.where(done[parent] & (out["depth"] > 0), out["conv_id"][parent], -1)
    out["parent_done"] = done[parent]
    return out, done


def _table(kind: str, shard: int, rows: dict[str, np.ndarray], chosen: np.ndarray, ends: list[str] | None = None) -> pa.RecordBatch:
    """Rows of a shard's output; without `ends`, no conversation is known to end there."""
    size = int(chosen.sum())
    columns = [pa.array([kind] * size, pa.string()), pa.array([shard] * size, pa.int32())]
    columns += [pa.array(rows[name][chosen], pa.int64()) for name in FIELDS]
    known = rows["parent_done"][chosen] & (rows["depth"][chosen] > 0)
    columns += [pa.array(rows["parent_conv_id"][chosen], pa.int64(), mask=~known), pa.array(ends or [None] * size, pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["kind", "shard", *FIELDS, "parent_conv_id", "ends"])


def _prefixes(block: list[tuple[int, str, list[int]]]) -> tuple[dict[str, np.ndarray], dict[tuple[int, int], list[int]]]:
    """A row for every prefix of every conversation of a block, and the conversations that end at each digest."""
    digests, depths, lengths, ends = [b"\0" * 16], [], [], {}
    for conv_id, path, sizes in block:
        running = md5()
        digests.append(running.digest())
        for start in range(0, len(path), DIGEST):
            running.update(path[start : start + DIGEST].encode())
            digests.append(running.digest())
        depths.append(len(sizes) + 1)
        lengths += [0, *sizes]
        ends.setdefault(digests[-1], []).append(conv_id)
    keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    counts = np.array(depths)
    starts = np.repeat(np.cumsum(counts) - counts, counts)
    n = len(starts)
    depth = np.arange(n) - starts
    own, above = keys[1:], np.where(depth[:, None] > 0, keys[:-1], keys[1:])
    rows = dict(low=own[:, 0], high=own[:, 1], up_low=above[:, 0], up_high=above[:, 1], depth=depth, bytes=np.array(lengths))
    rows["conv_id"] = np.repeat(np.array([conv_id for conv_id, _, _ in block]), counts)
    rows["first"], rows["last"] = (starts == 0).astype(int), (starts == n - counts[-1]).astype(int)
    return rows | {"n_convs": np.ones(n, int)} | {name: np.zeros(n, int) for name in SUMS[1:]}, ends


def _joined(tables: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Unfinished prefixes of neighbouring ranges, in order; only the outermost paths can go on beyond them."""
    for place, table in enumerate(tables):
        table["first"] = table["first"] * (place == 0)
        table["last"] = table["last"] * (place == len(tables) - 1)
    return {name: np.concatenate([table[name] for table in tables]) for name in FIELDS}


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Folds the sorted conversations of one task: finished prefixes, unfinished ones and the ids that end at those."""
    open_tables, shard, piece = [], 0, 0
    for block, shard in _blocks(batches):
        rows, ends = _prefixes(block)
        rows, done = fold(rows)
        names = list(map(np.ndarray.tobytes, np.stack([rows["low"], rows["high"]], 1)))
        digests = [sha256(",".join(map(str, ends[name])).encode()).hexdigest() if name in ends else NO_IDS for name, d in zip(names, done) if d]
        yield _table("done", shard, rows, done, digests)
        for i in np.flatnonzero(~done).tolist():
            ids = ends.get(names[i], [])
            for start in range(0, len(ids), IDS_AT_ONCE):
                row = {name: values[i : i + 1] for name, values in rows.items()} | {"depth": np.array([piece])}
                yield _table("ids", shard, row, np.array([True]), [",".join(map(str, ids[start : start + IDS_AT_ONCE]))])
                piece += 1
        open_tables.append({name: rows[name][~done] for name in FIELDS})
        if len(open_tables) == FAN_IN:
            rows, done = fold(_joined(open_tables))
            yield _table("late", shard, rows, done)
            open_tables = [{name: rows[name][~done] for name in FIELDS}]
    if open_tables:
        rows, done = fold(_joined(open_tables))
        yield _table("late", shard, rows, done)
        yield _table("open", shard, rows, ~done)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple[int, str, list[int]]], int]]:
    """Rows of (shard, conv_id, path, bytes) in blocks of bounded size."""
    block, turns, shard = [], 0, 0
    for batch in batches:
        for shard, *row in zip(*(column.to_pylist() for column in batch.columns)):
            block.append(row)
            turns += len(row[2]) + 1
            if turns >= TURNS_AT_ONCE:
                yield block, shard
                block, turns = [], 0
    if block:
        yield block, shard


def _fold_last_shards(table: pa.Table) -> pa.Table:
    """Folds the unfinished prefixes of all shards that are left, so that none stays unfinished."""
    nowhere = pa.array(np.zeros(len(table), np.int64))
    for name in ("first", "last"):
        table = table.set_column(table.schema.get_field_index(name), name, nowhere)
    return _fold_shards(table)


def _fold_shards(table: pa.Table) -> pa.Table:
    """Folds the unfinished prefixes of neighbouring shards."""
    columns = {name: table.column(name).to_numpy() for name in ["shard", *FIELDS]}
    tables = [{name: columns[name][columns["shard"] == shard] for name in FIELDS} for shard in np.unique(columns["shard"])]
    rows, done = fold(_joined(tables))
    shard = int(columns["shard"][0]) // FAN_IN
    return pa.Table.from_batches([_table("late", shard, rows, done), _table("open", shard, rows, ~done)])


def _id_digests(pieces: DataFrame) -> DataFrame:
    """The SHA-256 of the ids that end at each unfinished prefix, read piece by piece in order."""

    def run(batches):
        key, running = None, None
        given = lambda: pa.RecordBatch.from_arrays(
            [pa.array([key[0]], pa.int64()), pa.array([key[1]], pa.int64()), pa.array([running.hexdigest()])], names=["low", "high", "late_ends"]
        )
        for batch in batches:
            for low, high, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (low, high) != key:
                    if key:
                        yield given()
                    key, running = (low, high), sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
        if key:
            yield given()

    ordered = pieces.repartition("low", "high").sortWithinPartitions("low", "high", "shard", "depth")
    return ordered.select("low", "high", "ends").mapInArrow(run, "low long, high long, late_ends string")


def nodes(lists: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations in `lists` (as `turn_lists` gives them), from the empty one.

    Each is a node at the depth of its number of turns; its members are the
    conversations that begin so. Per node: conv_id (the smallest member), depth,
    parent_conv_id (that of the node one turn shorter; null at the root), n_convs
    (members), n_children, n_leaves (nodes without children at or below it),
    saved_tokens (summed at and below it: bytes of a node's last text times its
    members but one) and ends_sha256 (of the ids of the members that end there, in
    numerical order, joined by commas). A conversation with no turns ends at the
    root. An empty table has no nodes. conv_id must not repeat.

    A task holds `TURNS_AT_ONCE` turns, or one conversation if that is longer.
    """
    path = F.array_join(F.transform("turns", lambda t: t.digest), "")
    rows = stored(lists.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t.bytes).alias("bytes")), "turn-paths")
    ranged = rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = stored(ranged.select(F.spark_partition_id(), "conv_id", "path", "bytes").mapInArrow(_shards, SHARD), "prefix-shards")

    unfinished, late = found.where("kind = 'open'"), found.where("kind = 'late'")
    shards = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        last = shards <= FAN_IN
        fold_group = _fold_last_shards if last else _fold_shards
        folded = stored(unfinished.groupBy(F.floor(F.col("shard") / FAN_IN)).applyInArrow(fold_group, SHARD), "prefix-ends")
        late = late.union(folded.where("kind = 'late'"))
        if last:
            break
        unfinished, shards = folded.where("kind = 'open'"), -(-shards // FAN_IN)

    late = stored(late.join(_id_digests(found.where("kind = 'ids'")), ["low", "high"], "left").withColumn("ends", F.coalesce("late_ends", F.lit(NO_IDS))), "late-prefixes")
    every = found.where("kind = 'done'").union(late.drop("late_ends").select(*found.columns))
    parents = late.select(F.col("low").alias("up_low"), F.col("high").alias("up_high"), F.col("conv_id").alias("late_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, F.col("ends").alias("ends_sha256")]
    settled = every.where("depth = 0 OR parent_conv_id IS NOT NULL").select(*columns)
    others = every.where("depth > 0 AND parent_conv_id IS NULL").join(parents, ["up_low", "up_high"])
    return settled.union(others.withColumn("parent_conv_id", F.col("late_parent")).select(*columns))
