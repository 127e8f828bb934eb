"""Find benchmark passages in training text with a distributed positional inverted index.

``build_index`` stores, for every block of a few megabytes of documents, where
each token stands: sorted token hashes, and for each of them its positions.  A
block is one row of a Parquet table, so building needs no shuffle, a lost task
rewrites only its own blocks, and one index answers any number of benchmarks.

``find_passages`` looks up the windows of the test items.  In each block it
takes a window's rarest token, shifts that token's positions back by its place
in the window, and keeps the starts at which the next rarest tokens stand at
their places too.  Common words are only ever probed, never listed.  Starts at
which all tokens are near their places, but not all exactly there, are
proximity matches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipaudit.llm.words import ALPHANUMERIC, Words, covered, words
from shipaudit.session import materialize

WINDOW = 10
#: How far from its place a token of a proximity match may stand.
SLACK = 2
#: Text bytes per index block.
BLOCK_BYTES = 4 << 20
#: Text bytes of test items that are looked up in one pass over the index.
QUERY_BYTES = 16 << 20
#: Positions left free between documents, so that no window or shift reaches the next one.
_GAP = 1024

_ABSENT = np.int64(1) << 62


def _postings(batch: Words) -> dict[str, bytes]:
    place = np.arange(len(batch.hashes)) + _GAP * (batch.doc + 1)
    order = np.argsort(batch.hashes, kind="stable")
    terms, first = np.unique(batch.hashes[order], return_index=True)
    return {
        "terms": terms.tobytes(),
        "first": first.astype(np.uint32).tobytes(),
        "places": place[order].astype(np.uint32).tobytes(),
    }


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the index of all documents and return its table, one row per block.

    Tokens are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  Null and empty texts are listed without tokens.
    """
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for batch in words(rows["text"], ALPHANUMERIC, lower=True, max_bytes=BLOCK_BYTES):
                columns = {
                    "block": pa.array([uuid.uuid4().hex]),
                    "ids": pa.array([rows["id"].slice(batch.first_row, batch.rows).to_pylist()], pa.list_(rows["id"].type)),
                    "counts": pa.array([batch.counts.astype(np.int64)], pa.list_(pa.int64())),
                }
                columns |= {k: pa.array([v], pa.binary()) for k, v in _postings(batch).items()}
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"block string, ids array<{kind}>, counts array<long>, terms binary, first binary, places binary"
    return materialize(source.mapInArrow(index, schema))


class _Query:
    """Windows of test items: their distinct tokens, which of them stand where, and whose they are."""

    def __init__(self, texts: list[str | None], window: int):
        shapes: dict[tuple[int, ...], list[int]] = {}
        for batch in words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True):
            for row, (a, b) in enumerate(zip(batch.bounds[:-1], batch.bounds[1:])):
                item = batch.hashes[a:b].tolist()
                for i in range(max(1, len(item) - window + 1) if item else 0):
                    owners = shapes.setdefault(tuple(item[i : i + window]), [])
                    if not owners or owners[-1] != batch.first_row + row:
                        owners.append(batch.first_row + row)
        self.lengths = np.array([len(s) for s in shapes], dtype=np.int64)
        self.owners = list(shapes.values())
        flat = np.array([t for s in shapes for t in s], dtype=np.uint64)
        self.terms, inverse = np.unique(flat, return_inverse=True)
        self.tokens = np.full((len(shapes), window), -1, dtype=np.int64)
        self.tokens[np.arange(window) < self.lengths[:, None]] = inverse

    def starts(self, terms: np.ndarray, first: np.ndarray, places: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window number, first place and exactness of every match in one block."""
        none = np.empty(0, dtype=np.int64)
        if not len(terms) or not len(self.terms):
            return none, none, none.astype(bool)
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        known = terms[at] == self.terms
        ends = np.append(first[1:], len(places)).astype(np.int64)
        sizes = np.append(np.where(known, ends[at] - first[at], 0), _ABSENT)  # the last is for unused places
        counts = sizes[self.tokens]
        alive = np.flatnonzero((counts > 0).all(axis=1))
        if not len(alive):
            return none, none, none.astype(bool)
        order = np.argsort(counts[alive], axis=1, kind="stable")
        rarest = at[self.tokens[alive, order[:, 0]]]
        number = ends[rarest] - first[rarest]
        which = np.repeat(np.arange(len(alive)), number)
        step = np.arange(len(which)) - np.repeat(np.cumsum(number) - number, number)
        start = places[first[rarest][which] + step].astype(np.int64) - order[which, 0]
        # Postings sorted by token and place make one sorted list of keys that every probe searches.
        keys = (np.repeat(np.arange(len(terms)), ends - first) << 32) | places.astype(np.int64)
        exact = np.ones(len(which), dtype=bool)
        for k in range(1, order.shape[1]):
            column = order[which, k]
            used = column < self.lengths[alive[which]]
            token = at[np.where(used, self.tokens[alive[which], column], 0)]
            wanted = (token << 32) | (start + column)
            low = np.searchsorted(keys, wanted - slack)
            found = keys[np.minimum(low, len(keys) - 1)]
            near = (low < len(keys)) & (found <= wanted + slack)
            hit = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
            stay = near | ~used
            exact = (exact & (hit | ~used))[stay]
            which, start = which[stay], start[stay]
        return alive[which], start, exact


def find_passages(
    index: DataFrame,
    items: DataFrame,
    item_id: str = "item_id",
    item_text: str = "text",
    id_column: str = "doc_id",
    window: int = WINDOW,
    slack: int = SLACK,
) -> DataFrame:
    """Which test items each indexed document quotes, one row per document.

    Returns ``id_column``, ``n_words``, ``n_hit`` (words inside any matching
    window), ``items`` (ids of items with an exact window, sorted as text) and
    ``near_items`` (ids of items with a proximity match only).  An item shorter
    than ``window`` words is one window; one without words matches nothing.
    Items are read in groups of at most ``QUERY_BYTES``, and the results of all
    groups are joined, so the benchmark may have any size.
    """
    spark = index.sparkSession
    tests = items.select(items[item_id].cast("string").alias("item"), items[item_text].alias("text"))
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // QUERY_BYTES + 1
    kind = index.schema["ids"].dataType.elementType.simpleString()
    schema = f"block string, row int, id {kind}, n_words long, hits array<long>, items array<string>, near array<string>"
    parts = []
    for group in range(groups):
        rows = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == group).collect()
        names = [r["item"] for r in rows]
        query = spark.sparkContext.broadcast((names, _Query([r["text"] for r in rows], window)))
        parts.append(index.mapInArrow(_searcher(query, slack), schema))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    together = found.groupBy("block", "row").agg(
        F.first("id").alias(id_column),
        F.first("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"),
    )
    return together.select(
        id_column, "n_words", "n_hit", "items", F.array_sort(F.array_except("near", "items")).alias("near_items")
    )


def _searcher(query, slack: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, wanted = query.value
        for rows in batches:
            for i in range(rows.num_rows):
                places = np.frombuffer(rows["places"][i].as_py(), np.uint32)
                terms = np.frombuffer(rows["terms"][i].as_py(), np.uint64)
                first = np.frombuffer(rows["first"][i].as_py(), np.uint32).astype(np.int64)
                counts = np.asarray(rows["counts"][i].values)
                yield _matches(
                    names, wanted, rows["block"][i], rows["ids"][i].values, counts, terms, first, places, slack
                )

    return search


def _matches(names, wanted, block, ids, counts, terms, first, places, slack) -> pa.RecordBatch:
    """One row per document of a block."""
    window, start, exact = wanted.starts(terms, first, places, slack)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    begins = bounds[:-1] + _GAP * (np.arange(len(counts)) + 1)  # place of each document's first word
    doc = np.searchsorted(begins, start + slack, "right") - 1 if len(start) else start
    hits: list[np.ndarray] = [np.empty(0, dtype=np.int64)] * len(counts)
    quoted: list[set[str]] = [set() for _ in counts]
    near: list[set[str]] = [set() for _ in counts]
    for w, d, e in {*zip(window.tolist(), doc.tolist(), exact.tolist())}:
        (quoted if e else near)[d].update(names[o] for o in wanted.owners[w])
    for d in np.unique(doc[exact]):
        own = exact & (doc == d)
        inside = np.zeros(counts[d], dtype=bool)
        for length in np.unique(wanted.lengths[window[own]]):
            some = start[own & (wanted.lengths[window] == length)] - begins[d]
            inside |= covered(some, length, int(counts[d]))
        hits[d] = np.flatnonzero(inside)
    strings = pa.list_(pa.string())
    return pa.RecordBatch.from_pydict(
        {
            "block": pa.array([block.as_py()] * len(counts)),
            "row": pa.array(np.arange(len(counts), dtype=np.int32)),
            "id": ids,
            "n_words": pa.array(counts),
            "hits": pa.array(hits, pa.list_(pa.int64())),
            "items": pa.array([sorted(x for x in q if x is not None) for q in quoted], strings),
            "near": pa.array([sorted(x for x in q if x is not None) for q in near], strings),
        }
    )
