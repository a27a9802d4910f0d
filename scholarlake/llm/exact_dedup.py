"""Exact duplicates through an extendible-hash index on shared files.

1. Every task groups the equal texts of each batch it reads and writes one
   index entry per distinct text: hash, normalised bytes, largest id, number
   of rows. However many copies a text has, a batch contributes one entry.
   The ids behind an entry are written beside it.
2. A directory is grown over the entries' hashes: it doubles until no bucket
   holds more than ``BUCKET_BYTES`` of text, or only one hash is left in it.
3. One owner task per bucket, that is per range of hashes, chains the entries
   of equal hash and compares their bytes, so a hash collision never merges
   two texts.
4. Entries pass the result on to their ids. An entry stands for at most one
   batch of rows, so no key of this join is hot.
"""

import hashlib
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.common import ASCII_LOWER, utf8
from scholarlake.session import new_work_dir

#: Text a bucket may hold before it is split; an owner task keeps this in memory.
BUCKET_BYTES = 64 << 20
#: Entries an owner task returns at a time.
ROWS_OUT = 20_000
#: Directory levels added per look at the hashes.
LEVELS = 8
ENTRY = "entry string, hash long, body binary, digest string, top long, n long, ids array<long>"


def batch_entries(batches):
    """One row per distinct normalised text of each batch."""
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        groups: dict[bytes, list[int | None]] = {}
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            groups.setdefault(utf8(text).translate(ASCII_LOWER), []).append(i)
        hashes = np.array([xxhash.xxh64_intdigest(b) for b in groups], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array([f"{task}-{number}-{k}" for k in range(len(groups))], pa.string()), pa.array(hashes),
            pa.array(groups, pa.binary()), pa.array([hashlib.sha256(b).hexdigest() for b in groups], pa.string()),
            pa.array([largest(ids) for ids in groups.values()], pa.int64()),
            pa.array([len(ids) for ids in groups.values()], pa.int64()),
            pa.array(groups.values(), pa.list_(pa.int64()))], ["entry", "hash", "body", "digest", "top", "n", "ids"])


def largest(ids: list[int | None]) -> int | None:
    """The largest id; null only when all are."""
    return max((i for i in ids if i is not None), default=None)


def grow_directory(entries: DataFrame, bucket_bytes: int) -> list[tuple[int, int]]:
    """Buckets as (local depth, leading hash bits), in hash order.

    Starts from one bucket and splits those over ``bucket_bytes`` by the next
    bit. Only totals per bit prefix reach the driver, about as many as there
    are buckets.
    """
    done, open_buckets = [], [(0, 0)]
    sizes = entries.select("hash", F.octet_length("body").cast("long").alias("size"))
    while open_buckets:
        base = open_buckets[0][0]
        deep = min(base + LEVELS, 63)
        prefix = F.shiftrightunsigned("hash", 64 - deep)
        rows = sizes
        if base:
            rows = sizes.join(F.broadcast(entries.sparkSession.createDataFrame(
                [(b,) for _, b in open_buckets], "above long")), F.shiftrightunsigned("hash", 64 - base) == F.col("above"), "left_semi")
        totals = (rows.groupBy(prefix.alias("bits"))
                  .agg(F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high")).collect())
        leaves = {r.bits: (r.size, r.low != r.high) for r in totals}
        level, open_buckets = open_buckets, []
        while level:
            depth, bits = level.pop()
            first, last = bits << (deep - depth), (bits + 1) << (deep - depth)
            inside = [leaves[b] for b in range(first, last) if b in leaves]
            divisible = len(inside) > 1 or any(mixed for _, mixed in inside)
            if sum(size for size, _ in inside) <= bucket_bytes or not divisible:
                done.append((depth, bits))
            elif depth < deep:
                level += [(depth + 1, 2 * bits), (depth + 1, 2 * bits + 1)]
            elif deep < 63:
                open_buckets.append((depth, bits))
            else:
                done.append((depth, bits))
    return sorted(done, key=lambda bucket: bucket[1] << (64 - bucket[0]))


def chain_and_compare(batches):
    """Final row of every entry of a bucket: the id that stays and the group's size."""
    chains: dict[int, list] = {}
    for batch in batches:
        for entry, key, body, top, n in zip(*(column.to_pylist() for column in batch.columns)):
            chain = chains.setdefault(key, [])
            for group in chain:
                if group[0] == body:
                    break
            else:
                group = [body, top, 0, []]
                chain.append(group)
            group[1] = largest([group[1], top])
            group[2] += n
            group[3].append(entry)
    rows = ((entry, top, n) for chain in chains.values() for _, top, n, entries in chain for entry in entries)
    while part := list(islice(rows, ROWS_OUT)):
        entries, tops, sizes = zip(*part)
        yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), pa.array(tops, pa.int64()),
                                          pa.array(sizes, pa.int64())], ["entry", "keep_id", "group_size"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same after lower-casing A-Z; null counts
    as empty. The largest id of a group stays. Ids are integers; rows that
    repeat an id are marked alike, and a null id stays only (as null) where a
    group has no other. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "exact-index")
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .mapInArrow(batch_entries, ENTRY).write.option("compression", "zstd").parquet(path))
    entries = spark.read.parquet(path)
    directory = grow_directory(entries, bucket_bytes)
    starts = np.array([bits << (64 - depth) for depth, bits in directory], np.uint64)

    @F.pandas_udf("int")
    def owner(hashes: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, hashes.to_numpy().view(np.uint64), "right") - 1)

    resolved = (entries.select("entry", "hash", "body", "top", "n")
                .repartitionById(max(1, len(directory)), owner("hash"))
                .mapInArrow(chain_and_compare, "entry string, keep_id long, group_size long"))
    return (entries.select("entry", "digest", F.explode("ids").alias("id")).join(resolved, "entry")
            .select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))
