"""Remove passages that an earlier document already holds.

A passage is any 13 consecutive words.  Finding all that recur takes three steps:

* every window of 13 words has an anchor, the five-word phrase in it with the
  least hash.  Equal windows have equal anchors, and neighbouring windows mostly
  share one, so there are far fewer anchors than windows.  Anchors in one
  document only rule out most of the text;
* what is left is cut at its anchors and dealt into shards by anchor.  A shard
  confirms which windows recur, compiles them into an Aho-Corasick automaton,
  and streams its pieces of all documents through it.  The automaton
  reads phrases of five words, four words apart, so 13 words are three phrases;
* each document gets its covered words back and is written without them.

A shard works through its pieces in order of document id and in portions, so its
memory does not grow with the number of documents that hold a passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipaudit.llm.words import SPACED, Words, covered, mix, words

WINDOW = 13
ANCHOR = 5
#: Words in a phrase that the automaton reads, and from one phrase to the next; neighbours share a word.
PHRASE = 5
STRIDE = 4
#: Phrases in a window.
PHRASES = (WINDOW - PHRASE) // STRIDE + 1
#: Bits of a phrase's hash in each of its letters.  An automaton looks for the next letter in a list, so lists must be short.
LETTER_BITS = (5, 5, 6, 16)
#: Words of pieces that one automaton is compiled from.
PORTION_WORDS = 1 << 20


def _anchors(batch: Words) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of a slice, and for each the place of its anchor."""
    total = len(batch.hashes)
    phrase = np.full(total, np.iinfo(np.uint64).max, dtype=np.uint64)
    starts, hashes = batch.windows(ANCHOR)
    phrase[starts] = hashes
    windows = np.flatnonzero(batch.doc[: max(total - WINDOW + 1, 0)] == batch.doc[WINDOW - 1 :])
    best, place = phrase[windows], windows.copy()
    for i in range(1, WINDOW - ANCHOR + 1):
        other = phrase[windows + i]
        less = other < best
        best[less] = other[less]
        place[less] = windows[less] + i
    return windows, np.stack((place.astype(np.uint64), best))


def _pieces(batch: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and anchor hash of each longest run of windows with the same anchor."""
    windows, (place, anchor) = _anchors(batch)
    if not len(windows):
        return windows, windows, anchor
    new = np.concatenate(([True], (place[1:] != place[:-1]) | (windows[1:] != windows[:-1] + 1)))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(windows)) - 1
    return windows[first], windows[last] + WINDOW, anchor[first]


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for batch in words(rows["text"], SPACED):
            first, _, anchor = _pieces(batch)
            doc = batch.doc[first]
            once = np.unique(np.stack((doc.astype(np.uint64), anchor)), axis=1) if len(first) else np.empty((2, 0), np.uint64)
            yield pa.RecordBatch.from_pydict(
                {
                    "anchor": pa.array(once[1].view(np.int64)),
                    "key": rows["key"].take(pa.array(once[0].astype(np.int64) + batch.first_row)),
                }
            )


def _recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, those whose anchor has another row."""
    held: pa.RecordBatch | None = None  # the last row, which may belong to the next batch's first anchor
    before: int | None = None
    for rows in batches:
        if not rows.num_rows:
            continue
        if held is not None:
            rows = pa.Table.from_batches([held, rows]).combine_chunks().to_batches()[0]
        anchor = rows["anchor"].to_numpy()
        same = anchor[1:] == anchor[:-1]
        again = np.concatenate(([before is not None and anchor[0] == before], same))
        again[:-1] |= same
        held = rows.slice(rows.num_rows - 1)
        yield rows.slice(0, rows.num_rows - 1).filter(pa.array(again[:-1]))
        if len(anchor) > 1:
            before = int(anchor[-2])
    if held is not None:
        yield held.filter(pa.array([before is not None and held["anchor"][0].as_py() == before]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of each document whose anchors recur."""
    for rows in batches:
        anchors = rows["anchors"]
        for batch in words(rows["text"], SPACED):
            first, end, anchor = _pieces(batch)
            cuts = np.searchsorted(first, batch.bounds)
            keep = np.zeros(len(first), dtype=bool)
            for row in range(batch.rows):
                a, b = cuts[row], cuts[row + 1]
                if a < b:
                    known = np.asarray(anchors[batch.first_row + row].values).view(np.uint64)
                    keep[a:b] = np.isin(anchor[a:b], known)
            first, end, anchor = first[keep], end[keep], anchor[keep]
            codes = (batch.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            doc = batch.doc[first]
            owner = pa.array(doc + batch.first_row)
            yield pa.RecordBatch.from_pydict(
                {
                    "anchor": pa.array(anchor.view(np.int64)),
                    "id": rows["id"].take(owner),
                    "key": rows["key"].take(owner),
                    "first": pa.array((first - batch.bounds[doc]).astype(np.int32)),
                    "codes": pa.array([codes[a:b].tobytes() for a, b in zip(first.tolist(), end.tolist())], pa.binary()),
                }
            )


def _letters(codes: np.ndarray) -> np.ndarray:
    """The letters of the phrase at each word, all zero where the phrase runs over the end of a piece."""
    total = len(codes) - PHRASE + 1
    sums, whole = np.zeros(total, dtype=np.uint64), np.ones(total, dtype=bool)
    for i in range(PHRASE):
        word = codes[i : i + total]
        sums *= np.uint64(0x9E3779B97F4A7C15)
        sums += word
        whole &= word != 0
    sums = mix(sums)
    letters = np.zeros((len(codes), len(LETTER_BITS)), dtype=np.uint32)
    for place, bits in enumerate(LETTER_BITS):  # each place has letters of its own, so phrases can't be read askew
        letter = (sums & np.uint64((1 << bits) - 1)) + np.uint64((place + 1) << max(LETTER_BITS))
        letters[:total, place] = np.where(whole, letter, 0)
        sums >>= np.uint64(bits)
    return letters


class _Shard:
    """Finds, portion by portion, windows that an earlier document holds."""

    def __init__(self) -> None:
        self.hashes = np.empty(0, dtype=np.uint64)  # of all windows so far, sorted
        self.ids = np.empty(0, dtype=np.int64)  # the first document of each

    def search(self, rows: pa.Table) -> pa.RecordBatch:
        """Covered runs of words in pieces that are sorted by document id."""
        packed = rows["codes"].to_pylist()
        sizes = np.array([len(p) // 4 + 1 for p in packed])
        flat = np.frombuffer(b"\0\0\0\0".join(packed) + b"\0\0\0\0", np.uint32)  # a zero ends each piece
        piece = np.repeat(np.arange(len(packed)), sizes)
        ids = rows["id"].to_numpy()
        starts = np.flatnonzero(piece[: -WINDOW + 1] == piece[WINDOW - 1 :])
        starts = starts[flat[starts + WINDOW - 1] != 0]
        sums = np.zeros(len(starts), dtype=np.uint64)
        for i in range(WINDOW):
            sums *= np.uint64(0x9E3779B97F4A7C15)
            sums += flat[starts + i]
        sums = mix(sums)
        order = np.argsort(sums, kind="stable")
        ordered, docs = sums[order], ids[piece[starts[order]]]
        new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        head = np.flatnonzero(new)
        found, first, last = ordered[head], docs[head], docs[np.append(head[1:], len(ordered)) - 1]
        at = np.searchsorted(self.hashes, found)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == found[known]
        first = first.copy()
        first[known] = self.ids[at[known]]
        self.hashes = np.insert(self.hashes, at[~known], found[~known])
        self.ids = np.insert(self.ids, at[~known], first[~known])

        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        recurring = last > first
        letters = _letters(flat)
        places = starts[order[head[recurring]]]
        keys = np.concatenate([letters[places + i * STRIDE] for i in range(PHRASES)], axis=1)
        for key, holder in zip(keys.tolist(), first[recurring].tolist()):
            automaton.add_word(tuple(key), holder)
        if not len(automaton):
            return pa.RecordBatch.from_pydict({"key": [], "first": [], "end": []}, schema=_RUNS)
        automaton.make_automaton()
        hits = []
        for phase in range(STRIDE):  # a window may begin at any word
            stream = tuple(letters[phase::STRIDE].ravel().tolist())
            ends = np.array(list(automaton.iter(stream)), dtype=np.int64).reshape(-1, 2)
            begins = (ends[:, 0] // len(LETTER_BITS) - PHRASES + 1) * STRIDE + phase
            hits.append(begins[ends[:, 1] < ids[piece[begins]]])
        inside = np.concatenate(([False], covered(np.concatenate(hits), WINDOW, len(flat)), [False]))
        first, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        own = piece[first]
        shift = rows["first"].to_numpy()[own] - (np.cumsum(sizes) - sizes)[own]
        return pa.RecordBatch.from_arrays(
            [
                rows["key"].combine_chunks().take(pa.array(own)),
                pa.array((first + shift).astype(np.int32)),
                pa.array((end + shift).astype(np.int32)),
            ],
            schema=_RUNS,
        )


_RUNS = pa.schema([("key", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, held, size = _Shard(), [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch["codes"].nbytes // 4
        if size > PORTION_WORDS:
            yield shard.search(pa.Table.from_batches(held))
            held, size = [], 0
    if held:
        yield shard.search(pa.Table.from_batches(held))


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents without their covered words; bytes.split() cuts at the same six characters as SPACED."""
    for rows in batches:
        for begin in range(0, rows.num_rows, 512):
            some = rows.slice(begin, 512)
            counts, removed, kept = [], [], []
            for text, runs in zip(some["text"].cast(pa.binary()).to_pylist(), some["runs"].to_pylist()):
                found = (text or b"").split()
                counts.append(len(found))
                if runs:
                    stay = np.ones(len(found), dtype=bool)
                    for run in runs:
                        stay[run["first"] : run["end"]] = False
                    found = list(compress(found, stay.tolist()))
                removed.append(counts[-1] - len(found))
                kept.append(b" ".join(found))
            yield pa.RecordBatch.from_pydict(
                {
                    "id": some["id"],
                    "n_words": pa.array(counts, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                    "text": pa.array(kept, pa.binary()).cast(pa.string()),
                }
            )


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_words``, ``n_removed`` and ``text``, the words that stay with single spaces between.

    A word goes if it lies in a window of 13 words that also occurs in a
    document with a smaller id.  Ids are integers.  Null and empty texts have no
    words; rows with a null id are neither changed nor count as earlier; rows
    with equal ids do not remove words from each other.
    """
    text = docs[text_column]
    rows = docs.select(docs[id_column].cast("long").alias("id"), text.alias("text"), F.xxhash64(docs[id_column], text).alias("key"))
    known = rows.where("id IS NOT NULL AND text IS NOT NULL")
    anchors = known.select("key", "text").mapInArrow(_list_anchors, "anchor long, key long")
    anchors = anchors.repartition("anchor").sortWithinPartitions("anchor")
    shared = anchors.mapInArrow(_recurring, "anchor long, key long")
    shared = shared.groupBy("key").agg(F.collect_list("anchor").alias("anchors"))
    pieces = rows.join(shared, "key").select("id", "key", "text", "anchors")
    pieces = pieces.mapInArrow(_cut, "anchor long, id long, key long, first int, codes binary")
    pieces = pieces.repartition("anchor").sortWithinPartitions("id")
    runs = pieces.mapInArrow(_search, "key long, first int, end int")
    runs = runs.groupBy("key").agg(F.collect_list(F.struct("first", "end")).alias("runs"))
    stripped = rows.join(runs, "key", "left").select("id", "text", "runs")
    return stripped.mapInArrow(_strip, "id long, n_words long, n_removed long, text string").withColumnRenamed(
        "id", id_column
    )
