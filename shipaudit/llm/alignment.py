"""Align the tokens of two tokenizers over the same texts, and learn which ids stand for each other.

Both tokenizers cut a text, with a space before it, into byte ranges.  The
ranges of both sides are sorted by their starts; where a range starts at or
after everything that began before it has ended, both sides have a token end,
and a new group begins.  Within a group each token of one side is linked to
each of the other.  How many documents hold a link says which partner of a
token is the usual one.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipaudit.llm.tokens import KEPT_PIECES, PATTERN
from shipaudit.llm.words import text_slices
from shipaudit.operators import hot_keys, row_count_at_most, salted_join
from shipaudit.session import materialize

#: Both tokenizers end a token before a single space between two other characters.
_CUT = re.compile(r"(?<=\S)(?= \S)")
_SPACES = re.compile(r"\s\s")
#: Text bytes that are aligned together.
TOGETHER = 1 << 19
#: Different links up to which their counts are sent to all executors; a row takes some 40 bytes there.
SENT_LINKS = 2_000_000


def default_piece_model() -> str:
    """The model of word pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class _Tokenizers:
    """The ids that both tokenizers give to a text, found piece by piece; pieces seen before are not encoded again."""

    def __init__(self, ranks: str, piece_model: str):
        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self._a = encoding.encode_ordinary
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._b_tokens = [
            bytes([int(name[3:5], 16)]) if self._b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self._b_space = [self._b.piece_to_id("▁")]
        #: Bytes of each token.
        self.lengths = [np.array([*map(len, tokens)]) for tokens in (sorted(table, key=table.get), self._b_tokens)]
        #: The ids of each piece by tokenizer, None where B's tokens don't spell it; byte-level tokens always do.
        self._known: tuple[dict[str, bytes], dict[str, bytes | None]] = ({}, {})

    def _learn(self, pieces: list[str]) -> None:
        # The model puts a space before a text by itself, but not before an empty one.
        for piece, ids in zip(pieces, self._b.encode([piece[1:] for piece in pieces], num_threads=1)):
            ids = ids if piece != " " else self._b_space
            spelled = b"".join(map(self._b_tokens.__getitem__, ids)) == piece.encode()
            self._known[1][piece] = array("I", ids).tobytes() if spelled else None
            self._known[0][piece] = array("I", self._a(piece)).tobytes()

    def ids(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Four bytes for each id, by tokenizer and text; none for empty texts and those that tokens don't spell."""
        if len(self._known[0]) > KEPT_PIECES:
            self._known = ({}, {})
        cut = [_pieces(text) if text else [] for text in texts]
        self._learn([*{piece for pieces in cut for piece in pieces}.difference(self._known[0])])
        found: tuple[list[bytes], list[bytes]] = ([], [])
        for pieces in cut:
            b = [*map(self._known[1].__getitem__, pieces)]
            spelled = None not in b
            found[0].append(b"".join(map(self._known[0].__getitem__, pieces)) if spelled else b"")
            found[1].append(b"".join(b) if spelled else b"")
        return found


def _pieces(text: str) -> list[str]:
    """``text`` with a space before it, cut where both tokenizers end a token."""
    text = " " + text
    if "\0" in text or _SPACES.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ")[1:].split("\0")


def group_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A token and of every B token, from the places where tokens end; both cover the same bytes."""
    ends = np.concatenate((a_ends, b_ends))
    starts = np.concatenate(([0], a_ends[:-1], [0], b_ends[:-1])) if len(ends) else ends
    side = np.repeat([0, 1], (len(a_ends), len(b_ends)))
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(ends), dtype=np.int64)
    group[order] = np.concatenate(([0], np.cumsum(starts[order][1:] >= reached[:-1]))) if len(ends) else 0
    return group[: len(a_ends)], group[len(a_ends) :]


def _different(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of equal tokens in each group."""
    both, times = np.unique(group << 32 | ids, return_counts=True)
    return both >> 32, both & 0xFFFFFFFF, times


def _links(a_group, a, b_group, b, doc_of_group) -> tuple[np.ndarray, ...]:
    """Document, A id, B id and number of equal links, for the different links of each document."""
    a_group, a, a_times = _different(a_group, a)
    b_group, b, b_times = _different(b_group, b)
    first = np.searchsorted(b_group, a_group)
    partners = np.searchsorted(b_group, a_group, "right") - first
    one = np.repeat(np.arange(len(a)), partners)
    other = np.arange(len(one)) + np.repeat(first - np.cumsum(partners) + partners, partners)
    doc, link, times = doc_of_group[a_group[one]], a[one] << 32 | b[other], a_times[one] * b_times[other]
    order = np.lexsort((link, doc))
    doc, link = doc[order], link[order]
    new = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (link[1:] != link[:-1]))))[: len(doc)]
    times = np.add.reduceat(times[order], new) if len(new) else times
    return doc[new], link[new] >> 32, link[new] & 0xFFFFFFFF, times


class _Writer:
    """Writes groups as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, size: int):
        self._size = size
        self._names = pa.array([f"{i}{end}" for end in ",|;" for i in range(size)], pa.large_string())

    def write(self, a_group, a, b_group, b) -> tuple[np.ndarray, np.ndarray]:
        """The text of all groups, each closed by a semicolon, and where each group's text ends."""
        n = int(a_group[-1]) + 1
        a_stop, b_stop = np.cumsum(np.bincount(a_group, minlength=n)), np.cumsum(np.bincount(b_group, minlength=n))
        names = np.empty(len(a) + len(b), dtype=np.int64)
        names[np.arange(len(a)) + np.concatenate(([0], b_stop))[a_group]] = a
        names[np.arange(len(b)) + a_stop[b_group]] = b
        names[a_stop - 1 + np.concatenate(([0], b_stop[:-1]))] += self._size
        names[a_stop + b_stop - 1] += 2 * self._size
        written = self._names.take(pa.array(names))
        _, offsets, chars = written.buffers()
        return np.frombuffer(chars, np.uint8), np.frombuffer(offsets, np.int64)[a_stop + b_stop]


def align_tokens(
    docs: DataFrame, ranks: str, piece_model: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The aligned tokens of each document, one row per row of ``docs``.

    ``ranks`` names the byte-level vocabulary (A), ``piece_model`` the model of
    word pieces (B).  Returns ``id_column``, ``n_a``, ``n_b``, ``n_groups``,
    ``groups`` (the ids as text, see the contents of ``_Writer``) and ``links``:
    ``a``, ``b`` and ``times`` for each different pair of linked ids.  Strings
    of special tokens are plain text.  Null and empty texts, and texts that
    either side's tokens don't spell, such as those with U+2581, have no tokens.
    """
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _Tokenizers(ranks, piece_model)
        writer = _Writer(max(map(len, tokenizers.lengths)))
        for rows in batches:
            for begin, data, offsets in text_slices(rows["text"], TOGETHER):
                spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
                held = tokenizers.ids([data[start:end].tobytes().decode() for start, end in spans])
                yield _aligned(rows["id"].slice(begin, len(offsets) - 1), held, tokenizers.lengths, writer)

    links = "links array<struct<a: int, b: int, times: long>>"
    schema = f"id {kind}, n_a long, n_b long, n_groups long, groups string, {links}"
    return source.mapInArrow(align, schema).withColumnRenamed("id", id_column)


def _aligned(owner: pa.Array, held, lengths, writer: _Writer) -> pa.RecordBatch:
    """One row for each document, from the token ids of both sides."""
    n = len(owner)
    counts = [np.array([len(ids) // 4 for ids in side]) for side in held]
    a, b = (np.frombuffer(b"".join(side), np.uint32).astype(np.int64) for side in held)
    a_group, b_group = group_tokens(np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b]))
    n_groups, texts = np.zeros(n, dtype=np.int64), [""] * n
    per_doc = np.zeros(n + 1, dtype=np.int64)
    columns = [np.empty(0, dtype=np.int64)] * 3
    if len(a):
        doc_of_group = np.empty(a_group[-1] + 1, dtype=np.int64)
        doc_of_group[a_group] = np.repeat(np.arange(n), counts[0])
        n_groups = np.bincount(doc_of_group, minlength=n)
        chars, stops = writer.write(a_group, a, b_group, b)
        cuts = np.concatenate(([0], stops))[np.concatenate(([0], np.cumsum(n_groups)))].tolist()
        texts = [chars[x : max(x, y - 1)].tobytes().decode() for x, y in zip(cuts[:-1], cuts[1:])]
        doc, *columns = _links(a_group, a, b_group, b, doc_of_group)
        per_doc = np.searchsorted(doc, np.arange(n + 1))
    kinds = (("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64()))
    links = pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, kinds)], [k for k, _ in kinds])
    return pa.RecordBatch.from_pydict(
        {
            "id": owner,
            "n_a": pa.array(counts[0], pa.int64()),
            "n_b": pa.array(counts[1], pa.int64()),
            "n_groups": pa.array(n_groups),
            "groups": pa.array(texts, pa.string()),
            "links": pa.ListArray.from_arrays(pa.array(per_doc, pa.int32()), links),
        }
    )


def count_links(links: DataFrame) -> DataFrame:
    """``a``, ``b``, ``documents`` that hold the link, and whether it is the ``best`` of its A id, from rows per document."""
    counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"))
    most = F.max("documents").over(Window.partitionBy("a"))  # at most the other vocabulary
    return counts.withColumn("best", F.col("documents") == most)


def rate_links(aligned: DataFrame, sent_links: int = SENT_LINKS) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``: how usual a document's links are in all of them.

    ``n_best`` counts the links that are the most frequent of their A id, ties
    included, and ``count_sum`` adds up how many documents hold each link.
    Equal rows are rated one by one.
    """
    row = "_align_row"
    table = materialize(aligned.withColumn(row, F.monotonically_increasing_id()))
    links = table.select(row, F.inline("links"))
    counts = materialize(count_links(links))
    if row_count_at_most(counts, sent_links):
        rated = links.join(F.broadcast(counts), ["a", "b"])
    else:
        pair = F.struct("a", "b").alias("link")
        known = materialize(counts.select(pair, "documents", "best"))
        hot = hot_keys(known, "link", "documents")
        rated = salted_join(links.select(row, "times", pair), known, "link", hot, row)
    sums = rated.groupBy(row).agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    none = {"n_links": 0, "n_best": 0, "count_sum": 0}
    return table.drop("links").join(sums, row, "left").drop(row).fillna(none, [*none])
