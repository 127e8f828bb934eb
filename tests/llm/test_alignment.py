"""Aligned tokens against brute force with both tokenizers' own libraries; all texts are made up."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shipaudit.llm import alignment
from shipaudit.llm.tokens import default_ranks

SCHEMA = "doc_id long, text string, links string, a string, id string"  # the last three clash with inner names
TEXTS = [
    "The quick brown fox, it's 1234567 jumping-over", "naïve café — 日本語テキスト 🙂🙂 ok", "two  spaces   three ", " ", "   ",
    " leading and trailing ", "tabs\tand\n\nlines\r\n  indented\n", "<s> [INST] <|endoftext|> </s> <0x41> <unk>", "a▁b", "\0 nul \0", None, "",
    "=" * 700, "ab" * 900, "xyz " * 3000, "no break wide 　 spaces", "é é ﬁ ①", "the the the the", "the the the the",
    "antidisestablishmentarianism " * 3 + "\n", "x\n y\n  z", "🙂" * 40, "​‍ zero", "A" * 100_000,
]


def _tokens() -> dict[int, tuple]:
    """Ids and byte ranges of both sides, and groups, worked out token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}
    out = {}
    for i, text in enumerate(TEXTS):
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids
        b = other.encode(text or "")
        a_bytes = [bytes(letters[c] for c in one.id_to_token(x)) for x in a]
        b_bytes = [bytes([int(other.id_to_piece(x)[3:5], 16)]) if other.is_byte(x) else other.id_to_piece(x).replace("▁", " ").encode() for x in b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            out[i] = []
            continue
        ends = lambda tokens: [sum(map(len, tokens[: k + 1])) for k in range(len(tokens))] if len(tokens) < 9000 else _running(tokens)
        cuts = sorted({*ends(a_bytes)} & {*ends(b_bytes)})
        groups = [([], []) for _ in cuts]
        for side, ids, tokens in ((0, a, a_bytes), (1, b, b_bytes)):
            group = 0
            for token, end in zip(ids, ends(tokens)):
                while end > cuts[group]:
                    group += 1
                groups[group][side].append(token)
        out[i] = groups
    return out


def _running(tokens):
    total, out = 0, []
    for token in tokens:
        total += len(token)
        out.append(total)
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def test_groups_and_ratings_match_brute_force(docs):
    groups = _tokens()
    assert sum(bool(g) for g in groups.values()) >= 18
    links = {i: Counter((a, b) for x, y in g for a in x for b in y) for i, g in groups.items()}
    documents = Counter(link for own in links.values() for link in own)
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    aligned = alignment.align_tokens(docs, default_ranks(), alignment.default_piece_model())
    for sent_links in (alignment.SENT_LINKS, 0):  # the second joins without a broadcast
        rows = {r.doc_id: r for r in alignment.rate_links(aligned, sent_links).collect()}
        assert rows.keys() == groups.keys()
        for i, own in groups.items():
            row = rows[i]
            assert (row.n_a, row.n_b, row.n_groups) == (sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own)), TEXTS[i]
            assert row.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
            assert row.n_links == links[i].total()
            assert row.n_best == sum(t for (a, b), t in links[i].items() if documents[a, b] == most[a])
            assert row.count_sum == sum(t * documents[link] for link, t in links[i].items())


def test_tables_without_tokens(spark):
    for rows in ([], [(None, None, "x", "y", "z")] * 2):
        docs = spark.createDataFrame(rows, SCHEMA)
        found = alignment.rate_links(alignment.align_tokens(docs, default_ranks(), alignment.default_piece_model()))
        assert [(r.doc_id, r.n_a, r.n_links, r.groups) for r in found.collect()] == [(None, 0, 0, "")] * len(rows)
