"""Near-duplicate documents by a chosen-path join of their shingle sets.

A document is its set of five-word shingles, and two documents are linked when
their sets have a Jaccard similarity of 0.8 or more.  Comparing all pairs is out
of the question, so documents are dealt into buckets of likely partners:

* each set is sketched by the least hash under each of 64 hash functions, so
  two sets agree in a sketch token with a probability equal to their similarity;
* at every level a bucket samples tokens by a hash of its own path, and each
  sampled token that a set holds sends it into the bucket of that token.  The
  rate is such that similar sets meet in two buckets on average at each level,
  so their chance to stay together doesn't fall with depth;
* small buckets are compared by brute force.  Larger ones are split again,
  unless most of their sets would stay together: those are alike, and are
  compared in blocks;
* independent runs repeat this until the target recall is reached.

Copies are folded into one set first.  A pair that meets in several buckets
counts in the first of them only, and pairs are never written out: a bucket
returns, for each set, the number of its links and one partner to connect it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipaudit.llm.runs import groups
from shipaudit.llm.words import SPACED, Words, mix, words
from shipaudit.operators import connected_components
from shipaudit.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
SKETCH = 64
#: Expected buckets in which a pair at the threshold meets again, at each level of a run.
MEETINGS = 2.0
#: Sets in a bucket that is compared as it is, and in a block of a larger one.
BUCKET_SETS = 1500

_SEEDS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def runs_for(recall: float, meetings: float = MEETINGS) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``, at any depth."""
    met = 1.0
    for _ in range(200):  # the chance of a branching process to survive one more level
        met = 1 - math.exp(-meetings * met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _shingles(batch: Words) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each document; a text of fewer than five words is one shingle."""
    starts, hashes = batch.windows(SHINGLE)
    cuts = np.searchsorted(starts, batch.bounds)
    for row, count in enumerate(batch.counts.tolist()):
        if count >= SHINGLE:
            yield np.unique(hashes[cuts[row] : cuts[row + 1]])
        elif count:
            own = batch.hashes[batch.bounds[row] : batch.bounds[row + 1]]
            places = np.arange(2, count + 2, dtype=np.uint64)
            yield mix(np.array([np.sum(own * places * _SEEDS[0])], dtype=np.uint64))
        else:
            yield np.empty(0, dtype=np.uint64)


def _node(shingles: np.ndarray) -> bytes | None:
    """A 128-bit name of a set, null for the empty one."""
    if not len(shingles):
        return None
    sums = np.array([np.sum(mix(shingles)), np.sum(mix(shingles ^ _SEEDS[1]))], dtype=np.uint64)
    return sums.tobytes()


def _sketch(sets: list[np.ndarray]) -> list[bytes | None]:
    filled = [s for s in sets if len(s)]
    if not filled:
        return [None] * len(sets)
    flat = np.concatenate(filled)
    starts = np.cumsum([0, *(len(s) for s in filled[:-1])])
    least = np.empty((len(filled), SKETCH), dtype=np.uint32)
    for i, seed in enumerate(_SEEDS):
        least[:, i] = np.minimum.reduceat((flat * seed) >> np.uint64(32), starts)
    rows = iter(least)
    return [next(rows).tobytes() if len(s) else None for s in sets]


def _sketches(docs: DataFrame) -> DataFrame:
    kind = docs.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for batch in words(rows["text"], SPACED):
                sets = list(_shingles(batch))
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": rows["id"].slice(batch.first_row, batch.rows),
                        "node": pa.array([_node(s) for s in sets], pa.binary()),
                        "sketch": pa.array(_sketch(sets), pa.binary()),
                    }
                )

    return docs.mapInArrow(sketch, f"id {kind}, node binary, sketch binary")


def _choose(members: DataFrame, rate: float) -> DataFrame:
    """Send each set of each path into the buckets of the tokens that the path samples."""
    limit = np.uint64(min(rate, 1.0) * 2**64 * (1 - 2**-53))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            tokens = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint32).reshape(-1, SKETCH)
            paths = rows["path"].to_numpy().view(np.uint64)
            picks = mix(tokens * _SEEDS ^ mix(paths)[:, None])
            row, token = np.nonzero(picks < limit)
            yield pa.RecordBatch.from_pydict(
                {
                    "parent": rows["path"].take(pa.array(row)),
                    "path": pa.array(mix(picks[row, token] ^ paths[row]).view(np.int64)),
                    "node": rows["node"].take(pa.array(row)),
                }
            )

    return members.select("path", "node", "sketch").mapInArrow(choose, "parent long, path long, node binary")


def _buckets(sets: DataFrame, similarity: float, runs: int, bucket_sets: int) -> DataFrame:
    """``path, node, blocks``: buckets of two or more sets, and in how many blocks to compare them."""
    rate = MEETINGS / (similarity * SKETCH)
    starts = F.array(*[F.lit(r) for r in range(runs)]).cast("array<long>")
    level = materialize(_choose(sets.select(F.explode(starts).alias("path"), "node", "sketch"), rate))
    done = []
    while True:
        sizes = level.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        done.append(level.join(sizes.where(F.col("n") <= bucket_sets), "path").select("path", "node", F.lit(1).alias("blocks")))
        large = materialize(sizes.where(F.col("n") > bucket_sets))
        if large.limit(1).count() == 0:
            break
        members = level.join(large, "path").select("path", "node", "n")
        deeper = materialize(_choose(members.join(sets, "node"), rate))
        held = deeper.groupBy("parent", "path").agg(F.count(F.lit(1)).alias("m")).groupBy("parent").agg(F.max("m").alias("m"))
        alike = large.join(held, F.col("path") == F.col("parent"), "left").where("m IS NULL OR 2 * m >= n").select("path")
        alike = materialize(alike)
        blocks = F.ceil(F.col("n") / bucket_sets).cast("int").alias("blocks")
        done.append(members.join(alike, "path").select("path", "node", blocks))
        level = deeper.join(alike.withColumnRenamed("path", "parent"), "parent", "left_anti")
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    found = materialize(found.distinct())
    # Runs often bring the same few sets together again; one bucket of each such group is enough.
    member = F.xxhash64("node")
    same = found.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"), F.sum(member.cast("decimal(20,0)")).alias("s"), F.bit_xor(member).alias("x")
    )
    return found.join(same.groupBy("n", "s", "x").agg(F.min("path").alias("path")).select("path"), "path")


def _common(rows: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of some sets have in common."""
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    _, column, count = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(rows), len(rows)), dtype=np.float32)
    width = max(256, (1 << 22) // len(rows))
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        holds = np.zeros((len(rows), width), dtype=np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        common += holds @ holds.T
    return common


def _link(bucket: pa.Table, similarity: float) -> pa.RecordBatch:
    """Compare the sets of one bucket, or of two of its blocks."""
    sets = [np.frombuffer(s.as_py(), np.uint32) for s in bucket["shingles"]]
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    common = _common(sets)
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(linked, False)
    if bucket["a"][0] != bucket["b"][0]:
        block = bucket["block"].to_numpy()
        linked &= block[:, None] != block
    alone = ~linked.any(axis=1)
    if alone.all():
        return pa.RecordBatch.from_pydict({"node": [], "links": [], "root": []}, schema=_LINKS)
    path = bucket["path"][0].as_py()
    earlier = [np.array([p for p in paths if p < path], dtype=np.int64) for paths in bucket["paths"].to_pylist()]
    first = linked & (_common(earlier) == 0) if any(map(len, earlier)) else linked
    label = np.arange(len(sets))
    while True:
        near = np.where(linked, label, len(sets)).min(axis=1)
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            break
        label = new
    rows = np.flatnonzero(~alone)
    nodes = bucket["node"].combine_chunks()
    links = first.astype(np.float64) @ bucket["copies"].to_numpy().astype(np.float64)
    return pa.RecordBatch.from_arrays(
        [nodes.take(pa.array(rows)), pa.array(links[rows].astype(np.int64)), nodes.take(pa.array(label[rows]))],
        schema=_LINKS,
    )


_LINKS = pa.schema([("node", pa.binary()), ("links", pa.int64()), ("root", pa.binary())])


def _with_shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add the shingle set, in 32 bits each, to ``wanted`` (node, id, ...), from the document named there."""
    columns = [c for c in wanted.columns if c != "id"]
    rows = wanted.join(docs, "id").select("text", *columns)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in words(batch["text"], SPACED):
                sets = list(_shingles(some))
                own = batch.slice(some.first_row, some.rows)
                right = pa.array([_node(s) == n for s, n in zip(sets, own["node"].to_pylist())])
                packed = pa.array([np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [own[c] for c in columns] + [packed], names=[*columns, "shingles"]
                ).filter(right)

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in columns)
    return rows.mapInArrow(add, f"{kinds}, shingles binary")


def join_similar(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    bucket_sets: int = BUCKET_SETS,
) -> DataFrame:
    """``id_column``, ``class_id`` and ``n_links`` for every row of ``docs``.

    ``n_links`` is the number of other rows whose shingle set is similar enough,
    copies included; ``class_id`` is the least id among all rows connected by
    such links.  Null and empty texts have no shingles and are classes of their
    own.  Rows with a null id are linked only to rows with the same shingles.
    Every link is checked on the full sets; a link is missed with a probability
    of at most 1 - ``recall``.
    """
    docs = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    rows = materialize(_sketches(docs))
    sets = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("sketch").alias("sketch")
    )
    sets = materialize(sets)
    buckets = materialize(_buckets(sets.select("node", "sketch"), similarity, runs_for(recall), bucket_sets))
    paths = buckets.groupBy("node").agg(
        F.collect_list("path").alias("paths"), F.collect_list(F.struct("path", "blocks")).alias("places")
    )
    wanted = sets.select("node", "id", "copies").join(paths, "node")
    full = _with_shingles(docs, wanted).dropDuplicates(["node"])
    own = F.pmod(F.xxhash64("node"), F.col("place.blocks")).cast("int")
    beside = F.transform(
        F.sequence(F.lit(0), F.col("place.blocks") - 1),
        lambda other: F.struct(F.least(other, F.col("block")).alias("a"), F.greatest(other, F.col("block")).alias("b")),
    )
    dealt = (
        full.withColumn("place", F.explode("places"))
        .withColumn("block", own)
        .withColumn("pair", F.explode(beside))
        .select("place.path", "pair.a", "pair.b", "block", "node", "copies", "paths", "shingles")
    )
    dealt = dealt.repartition("path", "a", "b").sortWithinPartitions("path", "a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in groups(batches, ["path", "a", "b"]):
            if bucket.num_rows > 1:
                yield _link(bucket, similarity)

    found = materialize(dealt.mapInArrow(compare, "node binary, links long, root binary"))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("node", "root"))
    classes = (
        sets.select("node", "id", "copies")
        .join(linked, "node", "left")
        .join(parts, "node", "left")
        .select("node", "id", "copies", "links", F.coalesce("component", "node").alias("class"))
    )
    least = classes.groupBy("class").agg(F.min("id").alias("class_id"))
    classes = classes.join(least, "class").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.select("id", "node").join(classes, "node", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
