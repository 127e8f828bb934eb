"""The corpus queries' whole results against plain Python over made-up documents, and over empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shipaudit.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PAGES = "page_id long, url string, html string"
BENCHMARK = "item_id string, text string"

# All of these are made up for the test, the personal data included.
PHRASES = [
    "under the MIT License, or", "the mit  license: mit license", "Apache License 2.0", "GNU General\nPublic License",
    "write to anna.smith@example.org or bob@a-b.co.uk.", "from 10.0.0.255 and 10.0.0.256", "1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 not 4111-1111-1111-1112", "call +44 (20) 7946-0958 now", "+1 23", "<|endoftext|>", "a#b $5 <x> |",
]
ODD = [None, "", " ", "\n\n", "\0", "  x", "ÉCOLE école", "a\rb\x0bc", "word", "一二三 四五", "\U0001f600 " * 40, "x" * 5000]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(11)
    stock = [f"w{i}" for i in range(300)]
    passages = [" ".join(draw.choices(stock, k=25)) for _ in range(6)]
    made = list(ODD)
    for _ in range(90):
        parts = [" ".join(draw.choices(stock, k=draw.randrange(1, 40))) for _ in range(draw.randrange(1, 7))]
        parts += draw.choices(PHRASES, k=2) + draw.choices(passages, k=draw.randrange(3))
        draw.shuffle(parts)
        made.append(draw.choice([" ", "\n", " \t"]).join(parts))
    made += made[12:20] + [" ".join(draw.choices(stock, k=6000)), "again and again " * 300]
    return dict(enumerate(made, 5))


@pytest.fixture(scope="module")
def items(texts) -> dict[str, str | None]:
    found = [t.split() for t in texts.values() if t and len(t.split()) > 40]
    return {"10": " ".join(found[0][3:20]), "9": " ".join(found[1][5:12]), "none": None, "blank": " . ", "absent": "not in any text " * 4,
            "loud": " ".join(found[0][8:30]).upper()}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory, texts, items) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), BENCHMARK).write.parquet(f"{folder}/benchmark.parquet")
    pages = [(i, f"http://example.org/{i}", t) for i, t in texts.items()]
    spark.createDataFrame(pages, PAGES).repartition(3).write.parquet(f"{folder}/pages.parquet")
    return folder


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words: list[str], size: int) -> list[tuple]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def results(spark, root, query, columns: str, key: str = "doc_id") -> dict:
    rows = query(spark, root).select(key, *columns.split()).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_archived_pages(spark, root, texts):
    first = {}
    for i, text in texts.items():
        first.setdefault(text or "", i)

    def record(i, text):
        payload = (text or "").encode()
        again = len(payload) >= 100 and first[text] != i
        return len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first[text] if again else None

    found = results(spark, root, queries.page_archive, "payload_bytes payload_digest record_type refers_to", "page_id")
    assert found == {i: record(i, t) for i, t in texts.items()}


def test_license_places(spark, root, texts):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}

    def scan(text):
        words = plain_words(text)
        at = [(i, label) for phrase, label in phrases.items() for i, w in enumerate(windows(words, len(phrase))) if w == phrase]
        starts = [i for i, _ in at]
        return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in at}))

    found = results(spark, root, queries.license_labels, "n_words n_base first_word last_word base_labels labels score")
    assert {i: r[:5] for i, r in found.items()} == {i: scan(t) for i, t in texts.items()}
    assert all({*r[4].split(",")} <= {*r[5].split(","), ""} and 0 <= r[6] <= 1 for r in found.values())


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, root, texts):
    digits = lambda match: re.sub("[^0-9]", "", match)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }

    def scan(text):
        spans = [(kind, *m.span()) for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text or "") if holds(m[0])]
        counts = Counter(kind for kind, *_ in spans)
        return *[counts[kind] for kind in kinds], sha(",".join(f"{kind}:{a}:{b}" for kind, a, b in spans))

    found = results(spark, root, queries.personal_spans, "n_email n_ip n_card n_phone base_sha256")
    assert found == {i: scan(t) for i, t in texts.items()}


def test_text_without_earlier_passages(spark, root, texts):
    first = {}
    for i, text in texts.items():
        for window in windows(spaced_words(text), 13):
            first.setdefault(window, i)

    def left(i, text):
        words = spaced_words(text)
        gone = {at + k for at, w in enumerate(windows(words, 13)) if first[w] < i for k in range(13)}
        return len(words), len(gone), sha(" ".join(w for at, w in enumerate(words) if at not in gone))

    found = results(spark, root, queries.unrepeated_text, "n_words n_removed kept_sha256")
    assert found == {i: left(i, t) for i, t in texts.items()}


def test_shards(spark, root, texts):
    found = results(spark, root, queries.shuffled_shards, "size text_crc32 law shard slot grown_shard")
    data = {i: (t or "").encode() for i, t in texts.items()}
    assert {i: r[:3] for i, r in found.items()} == {i: (len(d) + 1, zlib.crc32(d), "key") for i, d in data.items()}
    slots = defaultdict(list)
    for *_, shard, slot, grown in found.values():
        slots[shard].append(slot)
        assert grown in (shard, queries.SHARDS)
    assert all(0 <= shard < queries.SHARDS and sorted(s) == list(range(len(s))) for shard, s in slots.items())


def test_packed_pieces(spark, root, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, root).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for number, (piece, start, length, crc) in enumerate(sorted(pieces[i])):
            assert (piece, start, crc) == (number, at, zlib.crc32(ids[at : at + length].tobytes()))
            assert length == 2048 or number == 0 or at + length == len(ids)
            at += length
        assert at == len(ids) and len(pieces[i]) == -(-len(ids) // 2048)
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_repetition(spark, root, texts):
    def measure(text):
        words = spaced_words(text)
        count = Counter(windows(words, 8))
        repeated = {at + k for at, w in enumerate(windows(words, 8)) if count[w] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if spaced_words(line)]
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed

    found = results(spark, root, queries.repetition_quality, "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept")
    assert {i: r[:6] for i, r in found.items()} == {i: measure(t) for i, t in texts.items()}
    assert not any(failed and kept for *_, failed, kept in found.values())


def test_benchmark_hits(spark, root, texts, items):
    sought = defaultdict(set)
    for item, text in items.items():
        words = plain_words(text)
        for window in windows(words, min(10, len(words))) if words else []:
            sought[window].add(item)

    def search(text):
        words, hit, held = plain_words(text), set(), set()
        for size in {len(w) for w in sought}:
            for at, window in enumerate(windows(words, size)):
                if window in sought:
                    hit.update(range(at, at + size))
                    held |= sought[window]
        return len(words), len(hit), len(held), sha(",".join(sorted(held))), bool(hit)

    expected = {i: search(t) for i, t in texts.items()}
    assert any(r[4] for r in expected.values())
    assert results(spark, root, queries.benchmark_passages, "n_words n_hit n_items items_sha256 contaminated") == expected


def test_texts_without_a_character(spark, tmp_path):
    """A task may get nothing but null and empty texts."""
    spark.createDataFrame([(1, None, "", "", 0), (2, "", "", "", 0)], DOCUMENTS).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", None), ("b", "")], BENCHMARK).write.parquet(f"{tmp_path}/benchmark.parquet")
    nothing = hashlib.sha256(b"").hexdigest()
    expected = {
        queries.repetition_quality: ("n_words word_chars n_dup_lines n_repeat_words kept", (0, 0, 0, 0, False)),
        queries.unrepeated_text: ("n_words n_removed kept_sha256", (0, 0, nothing)),
        queries.benchmark_passages: ("n_words n_hit n_items items_sha256", (0, 0, 0, nothing)),
        queries.license_labels: ("n_words n_base labels score", (0, 0, "", 0.0)),
        queries.personal_spans: ("n_email spans", (0, "")),
        queries.packed_sequences: ("piece length", (0, 1)),
        queries.uncommon_lines: ("n_lines n_dropped kept_sha256", (1, 0, nothing)),
        queries.aligned_tokens: ("n_a n_links groups_sha256", (0, 0, "")),
    }
    for query, (columns, row) in expected.items():
        assert results(spark, str(tmp_path), query, columns) == {1: row, 2: row}
    assert queries.near_duplicates(spark, str(tmp_path)).count() == 2


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS), ("pages", PAGES), ("benchmark", BENCHMARK)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (queries.page_archive, queries.license_labels, queries.personal_spans, queries.unrepeated_text, queries.shuffled_shards,
                  queries.packed_sequences, queries.repetition_quality, queries.benchmark_passages, queries.near_duplicates):
        assert query(spark, str(tmp_path)).collect() == []
