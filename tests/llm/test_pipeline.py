"""The whole way from documents to training sequences, on documents made up for the test."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw: random.Random, words: int = 60) -> str:
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(words))


def write(spark, folder: str, texts: dict[int, str | None], items: dict[str, str]) -> None:
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_bad_repeated_and_contaminated_documents_go(spark, tmp_path):
    draw = random.Random(8)
    clean = {i: prose(draw) for i in range(1, 31)}
    item = prose(draw, 15)
    gone = {
        40: None,
        41: "too short",
        42: "the same again " * 50,
        43: clean[1],
        44: clean[2] + " end",
        45: f"{prose(draw)} {item} {prose(draw)}",
    }
    private = {50: f"{prose(draw)} mail bob.jones@example.org today", 51: prose(draw, 3000)}
    write(spark, str(tmp_path), clean | gone | private, {"item": item})
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[r.doc_id].append((r.piece, bytes(r.ids)))
    assert pieces.keys() == clean.keys() | private.keys()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.frombuffer(b"".join(part for _, part in sorted(found)), "<u4") for i, found in pieces.items()}
    texts = {i: tokenizer.decode(found[:-1].tolist(), skip_special_tokens=False) for i, found in ids.items()}
    assert all(found[-1] == 0 for found in ids.values())
    assert {i: texts[i] for i in clean} == clean and texts[51] == private[51]
    assert "bob.jones" not in texts[50] and texts[50].startswith(private[50][:100])


def test_no_documents(spark, tmp_path):
    write(spark, str(tmp_path), {1: None}, {"item": "any"})
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
