"""Spelling variants against all pairs of words; all words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shipaudit.llm import spelling


def _is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    form, near = {}, {}
    for word, n in counts.items():
        others = [x for x in counts if _is_near(word, x)]
        near[word] = len(others)
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 10 * n:
            form[word] = best
    out = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out[word] = (form.get(word), root, n, near[word], counts.get(form.get(word)))
    return out


def _words() -> dict[str, int]:
    draw = random.Random(11)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 6))) for _ in range(250)}
    words |= {"aaaaaaa", "aaaaaaaa", "baaaaaaa", "x" * 3000, "x" * 3001, "ÿ×÷"}
    words |= {f"chain{'abcdefgh'[:k]}" for k in range(9)}
    return {w: draw.choice((1, 2, 3, 20, 30, 400, 5000, 60000)) for w in sorted(words)} | {
        f"chain{'abcdefgh'[:k]}": 2 * 10**k for k in range(9)
    }


@pytest.mark.parametrize("partitions", (1, 8))
def test_variants_match_all_pairs(spark, partitions):
    counts = _words()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions == 1)
    try:
        rows = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x")], "word string, n long, id string")
        found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(rows, min_count=2).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == _expected({w: n for w, n in counts.items() if n >= 2})


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Straße STRASSENBAHN strassenbahn", "élévation Élévation abcdefg1abcdefg", "short words", "longest" * 50_000, "x" * 6]
    rows = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    runs = re.compile("[A-Za-zÀ-ÿ]+")
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    expected = Counter(lower(w) for t in texts for w in runs.findall(t or "") if len(w) >= 7)
    assert {r.word: r.n for r in spelling.count_words(rows).collect()} == expected


def test_tables_without_words(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling.group_variants(empty).count() == 0
    assert spelling.count_words(spark.createDataFrame([], "text string")).count() == 0
    alone = spelling.group_variants(spark.range(1).select(F.lit("lonesome").alias("word"), F.lit(3).cast("long").alias("n")))
    assert [tuple(r) for r in alone.collect()] == [("lonesome", None, "lonesome", 3, 0, None)]
