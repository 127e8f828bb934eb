"""Remove lines that many documents share, and keep the count of lines reversible.

A line's key is the line without outer white space and with A-Z in lower case.
A table holds for every key how many documents have it.  Adding documents
raises these counts, deleting documents lowers them, and a key that passes the
limit either way enters or leaves the cuckoo filter of its shard.  The filters
are small; documents are read against them, and only lines that a filter knows
are looked up in the exact table, which settles the filters' mistakes.

Counts and filters live in a folder.  A change writes a new folder from the
one before it, which stays as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipaudit.llm import cuckoo
from shipaudit.llm.words import SPACED, span_hashes, text_slices
from shipaudit.operators import hot_keys, row_count_at_most, salted_join
from shipaudit.operators.joins import BROADCAST_ROW_LIMIT

#: A line in at least this many documents is common.
COMMON = 10
#: Filters that are sent to all executors together, a megabyte each; beyond that, all lines are looked up.
SENT_FILTERS = 64

LINE = "line struct<a: long, b: long>"


class _Lines:
    """The lines of a slice of documents: byte spans, 16-byte keys, and the first line of each document."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        breaks = np.flatnonzero(data == ord("\n"))
        self.starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
        self.ends = np.sort(np.concatenate((breaks, offsets[1:])))
        self.bounds = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
        solid = np.flatnonzero(SPACED[data])
        first, last = np.searchsorted(solid, self.starts), np.searchsorted(solid, self.ends)
        #: Numbers of the lines with a key, and their keys as two integers.
        self.filled = np.flatnonzero(first < last)
        begin, end = solid[first[self.filled]], solid[last[self.filled] - 1] + 1
        lower = np.where((data >= ord("A")) & (data <= ord("Z")), data | 32, data)
        # The second hash sees other byte values, so it agrees for different lines only by another chance.
        self.keys = np.stack((span_hashes(lower, begin, end), span_hashes(lower ^ 85, begin, end)), axis=1)

    @property
    def doc(self) -> np.ndarray:
        """The document of each line with a key."""
        return np.searchsorted(self.bounds, self.filled, "right") - 1

    def distinct(self) -> np.ndarray:
        """Places in ``keys`` of the first of equal lines of each document."""
        doc = self.doc
        order = np.lexsort((self.keys[:, 1], self.keys[:, 0], doc))
        rows = np.column_stack((doc.astype(np.uint64), self.keys))[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
        return order[new]


def _as_column(keys: np.ndarray) -> pa.Array:
    halves = keys.view(np.int64)
    return pa.StructArray.from_arrays([halves[:, 0], halves[:, 1]], ["a", "b"])


def _known(keys: np.ndarray, shards: int, filters: dict[int, bytes]) -> np.ndarray:
    """Which keys the filter of their shard takes for its own."""
    shard = keys[:, 1].view(np.int64) % shards
    found = np.zeros(len(keys), dtype=bool)
    for number in np.unique(shard):
        if number in filters:
            own = shard == number
            table = np.frombuffer(filters[number], np.uint16).reshape(-1, cuckoo.SLOTS)
            found[own] = cuckoo.contains(table, keys[own, 0])
    return found


def _list_keys(batches: Iterator[pa.RecordBatch], sent=None) -> Iterator[pa.RecordBatch]:
    """``key`` of a document and ``line`` for its different lines, with ``sent`` only for those that filters know."""
    for rows in batches:
        for begin, data, offsets in text_slices(rows["text"]):
            lines = _Lines(data, offsets)
            chosen = lines.distinct()
            if sent is not None:
                chosen = chosen[_known(lines.keys[chosen], *sent.value)]
            owner = rows["key"].take(pa.array(begin + lines.doc[chosen]))
            yield pa.RecordBatch.from_pydict({"key": owner, "line": _as_column(lines.keys[chosen])})


def _revise(key: tuple, changes: pa.Table, before: pa.Table) -> pa.Table:
    """The filter of one shard after lines became common or ceased to be."""
    held = before["filter"][0].as_py()
    table = np.frombuffer(held, np.uint16).reshape(-1, cuckoo.SLOTS).copy() if held else cuckoo.empty()
    keys, common = changes["a"].to_numpy().view(np.uint64), changes["common"].to_numpy()
    cuckoo.remove(table, keys[~common])
    cuckoo.insert(table, keys[common])
    return pa.table({"shard": pa.array([key[0].as_py()]), "filter": pa.array([table.tobytes()])})


def _change(docs: DataFrame, path: str, before: str | None, sign: int, text_column: str, common: int) -> None:
    spark = docs.sparkSession
    rows = docs.select(F.lit(0).cast("long").alias("key"), docs[text_column].alias("text"))
    counts = rows.mapInArrow(_list_keys, f"key long, {LINE}").groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("line", (sign * F.col("n")).alias("documents"), F.lit(False).alias("common"))
    if before:
        known = spark.read.parquet(f"{before}/lines").where("documents <> 0")
        counts = counts.unionByName(known.select(*counts.columns))
    counts = counts.groupBy("line").agg(F.sum("documents").alias("documents"), F.bool_or("common").alias("was_common"))
    counts.withColumn("common", F.col("documents") >= common).write.mode("errorifexists").parquet(f"{path}/lines")

    lines = spark.read.parquet(f"{path}/lines")
    total = lines.where("common").count()
    filters = spark.read.parquet(f"{before}/filters") if before else None
    shards = filters.select("shards").first()["shards"] if before else 0
    if shards and total <= shards * cuckoo.KEYS:
        changes = lines.where("common <> was_common")
    else:  # no filters yet, or too few: made from the exact table
        shards, changes = 2 * total // cuckoo.KEYS + 1, lines.where("common")
        filters = spark.range(shards).select(F.col("id").alias("shard"), F.lit(None).cast("binary").alias("filter"))
    changes = changes.select(F.pmod("line.b", F.lit(shards)).alias("shard"), "line.a", "common")
    revised = changes.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(
        _revise, "shard long, filter binary"
    )
    revised.withColumn("shards", F.lit(shards)).write.mode("errorifexists").parquet(f"{path}/filters")


def add_documents(
    docs: DataFrame, path: str, before: str | None = None, text_column: str = "text", common: int = COMMON
) -> None:
    """Write to ``path`` the counts and filters in ``before`` (default: none) with the lines of ``docs`` added.

    Every row counts as a document, repeated rows too.  Lines of white space
    only, null and empty texts have no keys.  ``path`` must be new.
    """
    _change(docs, path, before, 1, text_column, common)


def delete_documents(docs: DataFrame, path: str, before: str, text_column: str = "text", common: int = COMMON) -> None:
    """Write to ``path`` the counts and filters in ``before`` as if ``docs``, added earlier, had never been there."""
    _change(docs, path, before, -1, text_column, common)


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents without the lines whose keys are in ``gone``."""
    for rows in batches:
        for begin, data, offsets in text_slices(rows["text"]):
            lines = _Lines(data, offsets)
            some = rows.slice(begin, len(offsets) - 1)
            n_lines = np.diff(lines.bounds)
            n_dropped = np.zeros(len(n_lines), dtype=np.int64)
            texts = []
            edges = np.searchsorted(lines.filled, lines.bounds)
            for i, gone in enumerate(some["gone"]):
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                if gone.is_valid:
                    own = slice(edges[i], edges[i + 1])
                    keys = gone.values.field("a").to_numpy(), gone.values.field("b").to_numpy()
                    known = {*zip(*(half.tolist() for half in keys))}
                    common = [pair in known for pair in map(tuple, lines.keys[own].view(np.int64).tolist())]
                    dropped = {*(lines.filled[own][common] - lines.bounds[i]).tolist()}
                    text = b"\n".join(x for k, x in enumerate(text.split(b"\n")) if k not in dropped)
                    n_dropped[i] = len(dropped)
                texts.append(text)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": some["id"],
                    "n_lines": pa.array(n_lines),
                    "n_dropped": pa.array(n_dropped),
                    "text": pa.array(texts, pa.binary()).cast(pa.string()),
                }
            )


def drop_common_lines(
    docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text", sent_filters: int = SENT_FILTERS
) -> DataFrame:
    """``id_column``, ``n_lines``, ``n_dropped`` and ``text`` without the lines that are common by the counts in ``path``.

    The lines that stay are unchanged and joined by line breaks.  A null or
    empty text is one empty line, which stays; ids may be null or repeated.
    ``docs`` need not be among the counted documents.
    """
    spark = docs.sparkSession
    text = docs[text_column]
    rows = docs.select(docs[id_column].alias("id"), text.alias("text"), F.xxhash64(docs[id_column], text).alias("key"))
    common = spark.read.parquet(f"{path}/lines").where("common")
    filters = spark.read.parquet(f"{path}/filters").limit(sent_filters + 1).collect()
    sent = None
    if len(filters) <= sent_filters:
        sent = spark.sparkContext.broadcast((filters[0]["shards"], {f["shard"]: bytes(f["filter"]) for f in filters}))
    found = rows.select("key", "text").mapInArrow(partial(_list_keys, sent=sent), f"key long, {LINE}")
    if row_count_at_most(common, BROADCAST_ROW_LIMIT):
        found = found.join(F.broadcast(common), "line", "left_semi")
    else:
        found = salted_join(found, common, "line", hot_keys(common, "line", "documents"), "key", "left_semi")
    found = found.groupBy("key").agg(F.collect_set("line").alias("gone"))
    kind = rows.schema["id"].dataType.simpleString()
    left = rows.join(found, "key", "left").select("id", "text", "gone")
    left = left.mapInArrow(_strip, f"id {kind}, n_lines long, n_dropped long, text string")
    return left.withColumnRenamed("id", id_column)
