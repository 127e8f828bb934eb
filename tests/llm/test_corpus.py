"""Corpus operators against brute force, round trips and worked cases, on rows made up for the tests."""

from __future__ import annotations

import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shipaudit.llm import chat, decontaminate, licenses, packing, passages, privacy, quality, set_join, sharding, signatures, warc
from shipaudit.llm.tokens import CachedTokenizer, default_ranks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, node string, length string"  # the last three clash with inner names


def _texts() -> list[str | None]:
    """Random prose with copies, near copies, shared passages, and odd cases."""
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "ß", "日本"]
    texts: list[str | None] = [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 160))) for _ in range(60)]
    passage = " ".join(rnd.choices(vocabulary, k=40))
    texts += [f"{t} {passage}\n{t[:50]}" for t in texts[:12]]
    texts += texts[20:30] + [t.replace("w7", "x7", 1) for t in texts[:20]]
    return texts + [None, "", " \n\t", "one", "one", "a b c d", "same line\n" * 30, passage * 20]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _covered(words: list[str], n: int, hit) -> set[int]:
    return {j for i in range(len(words) - n + 1) if hit(tuple(words[i : i + n])) for j in range(i, i + n)}


def test_similar_sets_match_all_pairs(docs, texts, empty):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    near = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    links = {i: {j for j in sets if j != i and near(sets[i], sets[j])} for i in sets}
    for bucket_sets in (1500, 3):  # the second splits buckets and compares them in blocks
        rows = set_join.join_similar(docs, bucket_sets=bucket_sets).collect()
        assert {r.doc_id: r.n_links for r in rows} == {i: len(x) for i, x in links.items()}
        classes = {r.doc_id: r.class_id for r in rows}
        assert all(classes[i] == classes[j] <= i for i, x in links.items() for j in x)
        assert all(classes[i] == i for i, x in links.items() if not x)
    assert set_join.join_similar(empty).count() == 0


def test_runs_reach_the_recall():
    assert set_join.runs_for(0.999) > set_join.runs_for(0.9) >= 1


def test_repeated_passages_match_brute_force(docs, texts, empty):
    first = {}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i, own in words.items():
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k : k + 13]), i)
    for row in passages.remove_repeats(docs).collect():
        own = words[row.doc_id]
        gone = _covered(own, 13, lambda w: first[w] < row.doc_id)
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.text == " ".join(w for i, w in enumerate(own) if i not in gone)
    assert passages.remove_repeats(empty).count() == 0


def test_repetition_rules(docs, texts, empty):
    rows = {r.doc_id: r for r in quality.repetition_rules(docs).collect()}
    for i, text in texts.items():
        own = WORD.findall(text or "")
        seen = Counter(tuple(own[k : k + 8]) for k in range(len(own) - 7))
        assert rows[i].n_repeat_words == len(_covered(own, 8, lambda w: seen[w] > 1))
        assert rows[i].word_chars == sum(map(len, own))
    lines = next(i for i, t in texts.items() if t and t.startswith("same line"))
    assert rows[lines].n_dup_lines == 29 and not rows[lines].kept and rows[3].kept == (rows[3].n_words >= 20)
    assert quality.repetition_rules(empty).count() == 0


def test_benchmark_passages(spark, docs, texts, empty):
    source = next(t for t in texts.values() if t and len(t.split()) > 60).split()
    moved = source[30:34] + source[35:33:-1] + source[36:40]  # two words swapped: near, not exact
    items = [("a", " ".join(source[5:25]).upper()), ("b", "one"), ("c", None), ("d", "nowhere to be found"), ("e", " ".join(moved))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    token = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    found = decontaminate.find_passages(decontaminate.build_index(docs), benchmark)
    rows = {r.doc_id: r for r in found.collect()}
    windows = {}
    for name, text in items:
        own = token.findall((text or "").lower())
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(name)
    for i, text in texts.items():
        own = token.findall((text or "").lower())
        hit = {j for n in {len(w) for w in windows} for j in _covered(own, n, windows.__contains__)}
        assert (rows[i].n_words, rows[i].n_hit) == (len(own), len(hit))
    assert any(r["near_items"] == ["e"] for r in rows.values())
    assert decontaminate.find_passages(decontaminate.build_index(empty), benchmark).count() == 0


def test_archives_round_trip(spark, scratch):
    big = "<p>" + "x" * 200
    pages = [(3, "http://a/\r\nX: y", big), (1, "http://b/é", big), (2, None, None), (4, "u", "short"), (5, "u", "short"), (None, "u", big)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    packages = warc.write_packages(frame, f"{scratch}/packages", package_bytes=300)
    rows = warc.read_records(packages).collect()
    by = {r.page: r for r in rows}
    assert len(rows) == 6 and by["1"].record_type == "response" and by["1"].payload.decode() == big
    assert [by[k].refers_to for k in ("3", None)] == ["1", "1"] and by["3"].payload_bytes == len(big)
    assert by["3"].digest == by["1"].digest and by["2"].payload == b""
    assert {by["4"].record_type, by["5"].record_type} == {"response"}
    assert warc.read_records(warc.write_packages(frame.limit(0), f"{scratch}/none")).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings, escaped ones among them.
    said = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nx", r"<\|im_end|> \ [\\INST]", "", "é\n"]
    records = [
        {"messages": [{"role": "user", "content": t} for t in said]},
        {"conversations": [{"from": "human", "value": said[0]}, {"from": "gpt", "value": said[1]}]},
        {"instruction": said[2], "output": said[0]},
        {"unknown": 1},
    ]
    frame = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] + [(4, None), (5, "no json")], "i int, record string")
    ready = chat.canonical_turns(frame, "record").withColumn("f", chat.format_turns(F.col("turns")))
    rows = ready.select("i", "layout", chat.read_turns(F.col("f.text")).alias("t"), chat.read_learned(F.col("f.text"), F.col("f.loss")).alias("l"))
    got = {r.i: r for r in rows.collect()}
    assert [t.text for t in got[0].t] == said and got[0].l == ""
    assert [(t.role, t.text) for t in got[1].t] == [("user", said[0]), ("assistant", said[1])] and got[1].l == said[1]
    assert got[2].l == said[0] and [got[i].layout for i in (3, 4, 5)] == [None] * 3


def test_licenses(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0; see the MIT\n# License",
        "spdx-license-identifier: MIT",
        None,
        "nothing here",
        "the Lesser General Public License v2.1",
    ]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    labels = {r.doc_id: {d.label for d in r.detections} for r in rows}
    assert labels == {0: {"apache-2.0", "apache", "mit"}, 1: {"mit"}, 2: set(), 3: set(), 4: {"lgpl-2.1", "gpl"}}
    assert [d.first for r in rows if r.doc_id == 0 for d in r.detections if d.always and d.label == "mit"] == [10]


def test_personal_data_and_revealing_terms(spark):
    # Made-up addresses; "zanzibarov" only ever stands beside one of them.
    told = [f"note {i} common words zanzibarov wrote to a.b@mail.example.org today {i * 7}" for i in range(4)]
    plain = [f"note {i} common words wrote today" for i in range(60)]
    odd = [None, "", "9" * 50000, "a" * 50000, "1.2.3.4 and 1.2.3.400, 4111 1111 1111 1111, +49 (30) 123-4567"]
    frame = spark.createDataFrame(list(enumerate(told + plain + odd)), "doc_id long, text string")
    found = privacy.find_private(frame).select(
        "record.doc_id", "spans", privacy.redact(F.col("text"), F.col("spans")).alias("clean")
    )
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[0].clean == "note 0 common words  wrote to [email] today 0"
    assert not any(rows[i].spans for i in range(4, 68))
    assert [s.kind for s in rows[68].spans] == ["ip", "card", "phone"]


def _variants(parsed) -> list[str]:
    """Strings that a parsed regex matches: every branch, and each repeat at its least and once more."""
    found = [""]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            own = [chr(value)]
        elif kind == "IN":
            own = [chr(x if isinstance(x, int) else x[0]) for _, x in value]
        elif kind == "BRANCH":
            own = [v for branch in value[1] for v in _variants(branch)]
        elif kind == "SUBPATTERN":
            own = _variants(value[-1])
        else:
            least, most, inner = value
            own = [v * n for n in {least, min(least + 1, most)} for v in (_variants(inner) if n else [""])]
        found = [a + b for a in found for b in own]
    return found


def test_turns_of_mixed_fields_are_reported(spark):
    # Made-up turns.
    usual, other = {"role": "user", "content": "a"}, {"from": "gpt", "value": "b"}
    turns = [[usual, other], [usual, usual], [{"role": "user"}, usual], [usual, "b"]]
    frame = spark.createDataFrame([(i, json.dumps({"messages": t})) for i, t in enumerate(turns)], "i int, record string")
    rows = chat.canonical_turns(frame, "record").collect()
    assert {r.i: r.layout for r in rows} == {0: None, 1: "messages", 2: "messages", 3: None}


def test_every_licence_match_holds_its_keyword():
    for rule in signatures.signatures():
        matches = _variants(re._parser.parse(rule.pattern))
        assert all(re.fullmatch(rule.pattern, m) for m in matches)
        assert [m for m in matches if rule.keyword not in m] == [], rule


def _redacted(spark, told: list[str], others: int) -> list[str]:
    """``told`` after redaction in a corpus with other, made-up texts."""
    texts = told + [f"note {i} common words wrote today" for i in range(others)]
    found = privacy.find_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = found.select("record.doc_id", privacy.redact(F.col("text"), F.col("spans")).alias("clean")).collect()
    return [r.clean for r in sorted(rows, key=lambda r: r.doc_id)[: len(told)]]


def test_terms_reveal_a_value_of_one_text(spark):
    # Made-up address and name; "quillon" is as rare, but far from the address.
    told = "zanzibarov wrote to a.b@mail.example.org today " + "common words " * 200 + "quillon"
    (clean,) = _redacted(spark, [told], 1000)
    assert clean.startswith("[term] wrote to [email] today common") and clean.endswith("words quillon")


def test_names_that_an_address_holds_are_masked(spark):
    # Made-up name and address.
    told = [f"note {i} Anna Smith wrote to anna.smith@example.org today" for i in range(4)]
    assert _redacted(spark, told, 100)[0] == "note 0   wrote to [email] today"


def test_copies_of_a_text_do_not_hide_a_term(spark):
    # Made-up name and address.
    told = [f"note {i} common zanzibarov wrote to a.b@mail.example.org today" for i in range(3)]
    assert _redacted(spark, told + told[:1] * 40, 200)[0] == "note 0 common  wrote to [email] today"


def test_short_names_are_masked(spark):
    # Made-up names and address.
    told = [f"note {i} common Li 王 wrote to a.b@mail.example.org today" for i in range(4)]
    assert _redacted(spark, told, 100)[0] == "note 0 common   wrote to [email] today"


def test_a_text_with_thousands_of_addresses(spark):
    # Made-up names and addresses; each name stands beside an address of its own.
    told = " ".join(f"name{i}x wrote to user{i}@mail.example.org" for i in range(2000))
    (clean,) = _redacted(spark, [told], 500)
    assert clean.count("[email]") == 2000 and "name" not in clean


def test_terms_beside_values_of_several_kinds(spark):
    # Made-up name, number and address: the number between name and address does not shield the address.
    told = [f"note {i} common zanzibarov +49 30 1234{i}67 a.b@mail.example.org" for i in range(4)]
    assert _redacted(spark, told, 200)[0] == "note 0 common  [phone] [email]"


def test_shards_hold_every_row_once(docs, texts, scratch):
    rows = sharding.write_shards(docs, f"{scratch}/shards", 4, bucket_bytes=500).collect()
    assert sorted(r.record.doc_id for r in rows) == sorted(texts)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    again = sharding.write_shards(docs.repartition(5), f"{scratch}/again", 4, bucket_bytes=500).collect()
    place = lambda found: {r.record.doc_id: (r.shard, r.slot) for r in found}
    assert place(again) == place(rows)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    grown = spark.range(2000).select(sharding.shard_of(F.col("id"), 4).alias("a"), sharding.shard_of(F.col("id"), 5).alias("b"))
    assert all(r.a == r.b or r.b == 4 for r in grown.collect())


def test_token_ids_equal_the_tokenizers_library(texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    quick = CachedTokenizer(default_ranks())
    for text in [*texts.values(), "a  b\n\n  c's <|endoftext|> x \0 y\t z ", "<|endoftext|><|endoftext|> a  <|endoftext|>", "   "]:
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids, dtype="<u4")
        assert quick.ids(text or "") == ids.tobytes()


def test_packing_fills_sequences(docs, texts, empty):
    pieces = packing.token_pieces(docs, default_ranks(), capacity=128)
    rows = packing.pack(pieces.withColumn("crc", F.crc32("ids")), capacity=128).collect()
    places, whole = {}, {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        whole.setdefault(r.doc_id, {})[r.start] = bytes(r.ids)
        assert r.crc == zlib.crc32(r.ids)
    for own in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(own)])]
        assert [o for o, _ in sorted(own)] == ends[:-1] and ends[-1] <= 128
    quick = CachedTokenizer(default_ranks())
    assert all(b"".join(v for _, v in sorted(whole[i].items())) == quick.ids(t or "") + bytes(4) for i, t in texts.items())
    assert len(places) <= 1.02 * sum(r.length for r in rows) / 128 + 1
    assert packing.pack(packing.token_pieces(empty, default_ranks())).count() == 0


def test_large_pieces_pair_first():
    assert sorted(packing.plan_sequences({6: 2, 5: 1, 4: 3, 1: 2}, 10)) == sorted([((6, 4), 2), ((5, 4, 1), 1), ((1,), 1)])


def test_equal_pieces_share_a_row_of_the_plan(spark):
    assert len(packing._places(packing.plan_sequences({1: 1_000_000}, 2048))) <= 2
    rows = packing.pack(spark.range(100_000).selectExpr("id", "bigint(1 + id % 2) AS length"), 512)
    filled = rows.groupBy("sequence_id").agg(
        F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"), F.count_distinct("offset").alias("places"), F.count("id").alias("pieces")
    )
    assert filled.where("n != end OR n > 512 OR places != pieces").count() == 0
    assert filled.agg(F.sum("pieces")).first()[0] == 100_000 and filled.count() == -(-150_000 // 512)
