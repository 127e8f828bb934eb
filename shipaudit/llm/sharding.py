"""Write a corpus as evenly shuffled shards, with a two-pass external shuffle.

Pass one scatters the records by seeded hashes: a record's id decides its
shard, and a second hash its bucket, of which each shard has as many as are
needed for a bucket to fit into memory.  Pass two shuffles each bucket with
Fisher-Yates and writes it.  Buckets follow each other within a shard, so the
result is a uniform shuffle although no task sees more than a bucket.

Shards follow rendezvous hashing: every shard bids for a record, and the
highest bid wins.  One more shard then takes records only into itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shipaudit.llm.runs import groups
from shipaudit.operators import bounded_broadcast
from shipaudit.session import materialize

#: Text bytes of one bucket.
BUCKET_BYTES = 24 << 20
#: Buckets up to which their offsets are sent to all executors.
SENT_BUCKETS = 2_000_000


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard, from 0, whose bid for ``key`` is highest; null keys share one shard."""
    bids = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), key), F.lit(s).alias("shard")) for s in range(shards)]
    return F.array_max(F.array(*bids))["shard"]


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows of ``docs`` to ``path`` in ``shards`` folders and return them with their slots.

    The returned rows are read back from ``path``: the columns of ``docs``
    nested in ``record``, ``shard``, and ``slot``, a row's place in its shard,
    gapless from 0.  Null and empty texts count as one byte; repeated rows keep
    slots of their own.  The same rows and seed give the same order.
    """
    record = F.struct(*[docs[c].alias(c) for c in docs.columns]).alias("record")
    total = docs.agg(F.sum(F.coalesce(F.octet_length(docs[text_column]), F.lit(0)) + 1)).first()[0] or 0
    buckets = total // (bucket_bytes * shards) + 1
    scatter = F.pmod(F.xxhash64(F.lit(seed + 1), docs[id_column], docs[text_column]), F.lit(buckets))
    rows = docs.select(
        shard_of(docs[id_column], shards, seed).alias("shard"), scatter.cast("int").alias("bucket"), record
    )
    rows = rows.withColumn("number", (F.col("shard") * F.lit(buckets) + F.col("bucket")).cast("int"))
    order = F.xxhash64(F.col("record")[id_column], F.col("record")[text_column])
    # Each bucket is a partition of its own.
    rows = rows.repartitionById(int(shards * buckets), F.col("number")).drop("number")
    rows = rows.sortWithinPartitions("shard", "bucket", order)

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in groups(batches, ["shard", "bucket"]):
            at = [seed, bucket["shard"][0].as_py(), bucket["bucket"][0].as_py()]
            drawn = np.random.default_rng(at).permutation(bucket.num_rows)
            mixed = bucket.take(pa.array(drawn)).append_column("place", pa.array(np.arange(len(drawn))))
            yield from mixed.to_batches(max_chunksize=2048)

    mixed = rows.mapInArrow(shuffle, StructType([*rows.schema.fields, StructField("place", LongType())]))
    mixed.write.mode("errorifexists").partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(mixed.schema).parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = materialize(written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n")))
    shifts = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    # A row for each bucket of text, some 40 bytes in memory, spares all texts another shuffle.
    return written.join(bounded_broadcast(shifts, SENT_BUCKETS), ["shard", "bucket"]).select(
        "record", "shard", (F.col("place") + F.col("shift")).alias("slot")
    )
