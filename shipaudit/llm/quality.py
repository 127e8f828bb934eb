"""Repetition coverage: how much of each document lies in repeated n-grams and lines.

Boilerplate, keyword lists and generator loops repeat themselves; prose does
not.  For several n-gram lengths the rule measures which share of a document's
word characters lies inside n-grams that occur twice or more in it, and which
share lies in lines equal to an earlier line.  Short n-grams repeat by chance,
so they are allowed a larger share than long ones.

The work is one pass over the documents with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shipaudit.llm.words import SPACED, Words, covered, mix, per_document, span_hashes, words

#: Largest share of word characters that may lie in repeated n-grams, by n.
NGRAM_SHARES = {5: 0.40, 8: 0.35, 12: 0.35}
#: Largest share of word characters that may lie in lines equal to an earlier line.
LINE_SHARE = 0.30
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True


def _keys(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Hashes that only agree within one document."""
    return hashes ^ mix(doc.astype(np.uint64) + np.uint64(1))


def _repeated_words(batch: Words, n: int) -> np.ndarray:
    """Which words lie in an ``n``-gram found twice or more in their document, first place included."""
    starts, hashes = batch.windows(n)
    keys = _keys(hashes, batch.doc[starts])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return covered(starts[again], n, len(batch.hashes))


def _repeated_lines(batch: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words of lines with a word, and which of these lines equal an earlier one."""
    breaks = np.flatnonzero(batch.data == 10)
    starts = np.unique(np.concatenate((batch.offsets[:-1], breaks + 1)))
    starts = starts[starts < len(batch.data)]
    ends = np.append(starts, len(batch.data))[1:]  # none where all texts are empty
    ends = ends - (batch.data[ends - 1] == 10)
    first = np.searchsorted(batch.starts, starts)
    filled = first < np.searchsorted(batch.starts, ends)
    starts, ends, first = starts[filled], ends[filled], first[filled]
    keys = _keys(span_hashes(batch.data, starts, ends), batch.doc[first])
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][keys[order[1:]] == keys[order[:-1]]]] = True
    return first, again


def _measure(batch: Words, shares: Mapping[int, float], line_share: float) -> dict[str, np.ndarray]:
    points = np.concatenate(([0], np.cumsum((batch.data & 0xC0) != 0x80)))
    chars = points[batch.ends] - points[batch.starts]
    word_chars = per_document(batch.bounds, chars)
    total = np.maximum(word_chars, 1)
    n_words = batch.counts
    first, again = _repeated_lines(batch)
    in_line = np.zeros(len(chars) + 1, dtype=np.int64)
    line_doc = batch.doc[first]
    in_line[first] = 1
    line_of = np.cumsum(in_line[:-1]) - 1
    line_chars = per_document(batch.bounds, chars * again[line_of]) if len(first) else word_chars * 0
    repeat = per_document(batch.bounds, _repeated_words(batch, REPEAT_WINDOW))
    symbols = np.concatenate(([0], np.cumsum(_IS_SYMBOL[batch.data])))[batch.offsets]
    out = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.diff(symbols),
        "n_dup_lines": np.bincount(line_doc[again], minlength=batch.rows),
        "n_repeat_words": repeat,
        "line_share": line_chars / total,
    }
    failed = (n_words < MIN_WORDS) | (100 * repeat > MAX_REPEAT_PERCENT * n_words)
    kept = ~failed & (out["line_share"] <= line_share)
    for n, share in shares.items():
        out[f"share_{n}"] = per_document(batch.bounds, chars * _repeated_words(batch, n)) / total
        kept &= out[f"share_{n}"] <= share
    return out | {"base_failed": failed, "kept": kept}


def repetition_rules(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shares: Mapping[int, float] = NGRAM_SHARES,
    line_share: float = LINE_SHARE,
) -> DataFrame:
    """Measures and verdict for every row of ``docs``, one row each.

    Returns ``id_column``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``line_share``, one
    ``share_<n>`` per n-gram length, ``base_failed`` (too short, or too many
    words in repeated 8-grams) and ``kept``.  A null or empty text has no words
    and is not kept; a null id is returned as null; repeated rows are judged
    one by one.
    """
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ratios = ["line_share", *(f"share_{n}" for n in shares)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for batch in words(rows["text"], SPACED):
                found = _measure(batch, shares, line_share)
                columns = {"id": rows["id"].slice(batch.first_row, batch.rows)}
                columns |= {k: pa.array(found[k].astype(np.int64)) for k in names}
                columns |= {k: pa.array(found[k].astype(np.float64)) for k in ratios}
                columns |= {k: pa.array(found[k]) for k in ("base_failed", "kept")}
                yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(
        [f"id {kind}", *(f"{k} long" for k in names), *(f"{k} double" for k in ratios)]
        + ["base_failed boolean", "kept boolean"]
    )
    return source.mapInArrow(judge, schema).withColumnRenamed("id", id_column)
