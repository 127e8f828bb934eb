"""Removal of common lines against brute force, and its counts after documents came and went; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shipaudit.llm import cuckoo, lines

SPACE = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string, line string, key string"  # the last two clash with inner names


def _key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def _expected(counted: list[str | None], texts: dict[int, str | None], common: int) -> dict[int, tuple]:
    found = Counter(k for t in counted for k in {*map(_key, (t or "").split("\n"))} if k)
    out = {}
    for i, text in texts.items():
        own = (text or "").split("\n")
        kept = [x for x in own if not _key(x) or found[_key(x)] < common]
        out[i] = (len(own), len(own) - len(kept), "\n".join(kept))
    return out


def _found(rows) -> dict[int, tuple]:
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in rows.collect()}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(3)
    stock = [f"Line number {i}" for i in range(60)] + ["É", "é", " ", "", "  ", "a\rb", "\0"]
    made = []
    for _ in range(150):
        own = draw.choices(stock, k=draw.randint(0, 12))
        made.append("\n".join(draw.choice(("", " ", "\t\r")) + draw.choice((x, x.upper())) for x in own))
    return dict(enumerate([*made, None, "", "\n", "\n\n", "same\n" * 5000 + "end", "x" * 3_000_000]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], SCHEMA).repartition(5)


def test_common_lines_match_brute_force(docs, texts, scratch):
    lines.add_documents(docs, f"{scratch}/all")
    expected = _expected([*texts.values()], texts, lines.COMMON)
    assert sum(x[1] for x in expected.values()) > 100
    for sent_filters in (lines.SENT_FILTERS, 0):  # the second looks all lines up
        assert _found(lines.drop_common_lines(docs, f"{scratch}/all", sent_filters=sent_filters)) == expected


def test_deleted_documents_leave_no_trace(spark, docs, texts, scratch):
    first, second = docs.where("doc_id < 70"), docs.where("doc_id >= 70")
    lines.add_documents(first, f"{scratch}/one")
    lines.add_documents(second, f"{scratch}/two", before=f"{scratch}/one")
    assert _found(lines.drop_common_lines(docs, f"{scratch}/two")) == _expected([*texts.values()], texts, lines.COMMON)
    lines.delete_documents(second, f"{scratch}/three", before=f"{scratch}/two")
    some = [t for i, t in texts.items() if i < 70]
    assert _found(lines.drop_common_lines(docs, f"{scratch}/three")) == _expected(some, texts, lines.COMMON)
    counts = lambda name: {tuple(r.line): r.documents for r in spark.read.parquet(f"{scratch}/{name}/lines").where("documents <> 0").collect()}
    assert counts("one") == counts("three")
    held = lambda name: sum(np.count_nonzero(np.frombuffer(r.filter, np.uint16)) for r in spark.read.parquet(f"{scratch}/{name}/filters").collect())
    assert held("one") == held("three") < held("two")


def test_tables_without_lines(spark, docs, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    lines.add_documents(empty, f"{scratch}/none")
    assert lines.drop_common_lines(empty, f"{scratch}/none").count() == 0
    assert {r.n_dropped for r in lines.drop_common_lines(docs, f"{scratch}/none").collect()} == {0}
    repeated = spark.createDataFrame([(None, "a\nA b")] * 10, "doc_id long, text string")
    lines.add_documents(repeated, f"{scratch}/ten", before=f"{scratch}/none")
    assert [tuple(r) for r in lines.drop_common_lines(repeated, f"{scratch}/ten").distinct().collect()] == [(None, 2, 2, "")]


def test_filters_hold_and_forget_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 64, cuckoo.KEYS, dtype=np.uint64))
    keys[:6] = keys[0] + (np.arange(6, dtype=np.uint64) << np.uint64(20))  # equal fingerprints and buckets
    table = cuckoo.empty()
    cuckoo.insert(table, keys)
    assert cuckoo.contains(table, keys).all()
    others = np.random.default_rng(2).integers(0, 1 << 64, 200_000, dtype=np.uint64)
    assert cuckoo.contains(table, others).mean() < 0.001
    cuckoo.remove(table, keys[::2])
    assert cuckoo.contains(table, keys[1::2]).all()
    assert cuckoo.contains(table, keys[::2]).mean() < 0.001
    cuckoo.remove(table, keys[1::2])
    assert not table.any()
    with pytest.raises(ValueError, match="full"):
        cuckoo.insert(table, np.arange(table.size, dtype=np.uint64))
    with pytest.raises(ValueError, match="share"):
        cuckoo.insert(table, np.arange(9, dtype=np.uint64) << np.uint64(20))
