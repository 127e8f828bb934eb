"""Pack documents into training sequences of a fixed number of tokens.

How many pieces there are of each length decides how well they pack, not which
documents they come from.  So only the number of pieces per length, at most one
row per possible length, is gathered; large-item matching works on these
counts:

* pieces above a third of the capacity go into a sequence at most two at a
  time, each with the largest partner that fits;
* smaller pieces, largest first, go into the tightest gap that takes them, and
  into new sequences when none does.

The outcome says which places of which sequences the first, second, ... piece
of each length takes.  Every piece finds its place by its number among the
pieces of its length.  The plan is as good as one made over all pieces in one
process, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipaudit.llm.tokens import CachedTokenizer
from shipaudit.session import materialize

CAPACITY = 2048
END_OF_TEXT = 0
#: Rows that are numbered together when pieces of one length are counted.
CELL_ROWS = 100_000


def token_pieces(
    docs: DataFrame,
    ranks: str,
    capacity: int = CAPACITY,
    end: int = END_OF_TEXT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Token ids of all documents, each closed by ``end``, in pieces of at most ``capacity`` ids.

    Only documents above ``capacity`` are cut; the first piece takes the odd
    rest, all others are full.  Returns ``id_column``, ``piece`` (from 0),
    ``start`` (the document's ids before the piece), ``length`` and ``ids``
    (little-endian, four bytes each).  A null or empty text is one piece that
    holds only ``end``.
    """
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    close = end.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = CachedTokenizer(ranks)
        for rows in batches:
            for first in range(0, rows.num_rows, 512):
                texts = rows["text"].slice(first, 512).to_pylist()
                owner, piece, start, ids = [], [], [], []
                for row, text in enumerate(texts, first):
                    found = tokenizer.ids(text or "") + close
                    total = len(found) // 4
                    cuts = [0, *range(total % capacity or capacity, total, capacity), total]
                    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        owner.append(row)
                        piece.append(i)
                        start.append(a)
                        ids.append(found[4 * a : 4 * b])
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": rows["id"].take(pa.array(owner, pa.int64())),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array(start, pa.int64()),
                        "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )

    schema = f"id {kind}, piece int, start long, length long, ids binary"
    return source.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def plan_sequences(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """How to fill sequences from ``counts`` pieces per length: contents, and how many sequences hold them."""
    left = {length: n for length, n in counts.items() if n}
    gaps: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]

    def put(contents: tuple[int, ...], bins: int) -> None:
        if bins:
            gaps[capacity - sum(contents)].append((contents, bins))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        top = large[-1]
        partner = next((x for x in reversed(large) if x + top <= capacity and (x != top or left[top] > 1)), None)
        if partner is None:
            bins = left.pop(top)
            large.pop()
            put((top,), bins)
            continue
        bins = left[top] // 2 if partner == top else min(left[top], left[partner])
        put((top, partner), bins)
        for length in (top, partner):
            left[length] -= bins
            if not left[length] and length in large:
                large.remove(length)
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        n = left[length]
        while n:
            gap = next((g for g in range(length, capacity) if gaps[g]), capacity)
            contents, bins = gaps[gap].pop() if gap < capacity else ((), n)
            each = min(gap // length, n)  # the tightest gap stays the tightest while it takes more
            used = min(bins, n // each)
            n -= used * each
            if contents:
                put(contents, bins - used)
            put(contents + (length,) * each, used)
    return [x for same in gaps for x in same]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where runs of equally long pieces go: length, first and last number, first sequence, how many sequences, offset.

    Such a run fills one place in each of its sequences, then the place beside
    it, and so on.
    """
    seen: dict[int, int] = {}
    rows, sequence = [], 0
    for contents, bins in plan:
        offset = 0
        for length, same in groupby(contents):
            each = len(list(same))
            first = seen.get(length, 0)
            seen[length] = first + bins * each
            rows.append((length, first, seen[length] - 1, sequence, bins, offset))
            offset += length * each
        sequence += bins
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Pieces lie in a sequence without gaps, from offset 0.  Other columns pass
    through unchanged, whatever they hold; equal rows get places of their own.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    row = "_pack_row"
    table = materialize(pieces.withColumn(row, F.monotonically_increasing_id()))
    counts = {r["length"]: r["n"] for r in table.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = _places(plan_sequences(counts, capacity))
    places = spark.createDataFrame(
        plan or [(0, 0, 0, 0, 0, 0)],
        "length long, _pack_from long, _pack_to long, _pack_base long, _pack_bins long, _pack_offset long",
    )
    # Numbers within a length: within cells of bounded size first, then shifted by the cells before.
    cells = sum(counts.values()) // CELL_ROWS + 1
    numbered = table.withColumn("_pack_cell", F.pmod(F.xxhash64(row), F.lit(cells)))
    within = Window.partitionBy("length", "_pack_cell").orderBy(row)
    before = Window.partitionBy("length").orderBy("_pack_cell").rowsBetween(Window.unboundedPreceding, -1)
    shifts = numbered.groupBy("length", "_pack_cell").agg(F.count(F.lit(1)).alias("n"))
    shifts = shifts.select("length", "_pack_cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_pack_shift"))
    numbered = numbered.withColumn("_pack_number", F.row_number().over(within) - 1).join(
        shifts, ["length", "_pack_cell"]
    )
    number = F.col("_pack_number") + F.col("_pack_shift")
    # At most a few rows per possible length, so this table's size does not depend on the corpus.
    found = numbered.withColumn("_pack_number", number).join(F.broadcast(places), "length")
    found = found.where(F.col("_pack_number").between(F.col("_pack_from"), F.col("_pack_to")))
    run = F.col("_pack_number") - F.col("_pack_from")
    sequence = F.col("_pack_base") + run % F.col("_pack_bins")
    offset = F.col("_pack_offset") + F.col("length") * F.floor(run / F.col("_pack_bins"))
    return found.select(*columns, sequence.alias("sequence_id"), offset.alias("offset"))
