"""The corpus operators applied to a folder of Parquet tables, one result row per document, page or piece."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.llm import (
    alignment,
    chat,
    decontaminate,
    licenses,
    lines,
    packing,
    passages,
    privacy,
    quality,
    set_join,
    sharding,
    warc,
)
from shipaudit.llm.tokens import default_ranks
from shipaudit.session import ensure_checkpoint_dir

SHARDS = 16


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _scratch(spark: SparkSession, kind: str) -> str:
    """A new folder name in the store that all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write every page into WARC packages and report what the packages hold for it."""
    packages = warc.write_packages(_table(spark, root, "pages"), _scratch(spark, "packages"))
    records = warc.read_records(packages)
    return records.select(
        F.col("page").cast("long").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "url",
    )


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle all documents into shard files and report where each one went."""
    written = sharding.write_shards(_table(spark, root, "documents"), _scratch(spark, "shards"), SHARDS)
    text = F.coalesce(F.col("record.text").cast("binary"), F.lit(b""))
    return written.select(
        "record.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("record.doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place the tokens of every document in training sequences."""
    pieces = packing.token_pieces(_table(spark, root, "documents"), default_ranks())
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(checked)


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by how much it repeats itself."""
    return quality.repetition_rules(_table(spark, root, "documents"))


def _list_digest(items: Column) -> Column:
    return F.sha2(F.concat_ws(",", items).cast("binary"), 256)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Find passages of benchmark items in all documents."""
    index = decontaminate.build_index(_table(spark, root, "documents"))
    found = decontaminate.find_passages(index, _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _list_digest(F.col("items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label every document with the licences it names, quotes or is put under."""
    found = licenses.scan_licenses(_table(spark, root, "documents"))
    labels = lambda rows: F.array_join(F.array_sort(F.array_distinct(F.transform(rows, lambda d: d["label"]))), ",")
    always = F.filter("detections", lambda d: d["always"])
    starts = F.transform(always, lambda d: d["first"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(always).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(always).alias("base_labels"),
        labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["weight"])), F.lit(0.0)).alias("score"),
    )


def _span_digest(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document, and the words that would reveal it."""
    found = privacy.find_private(_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    shaped = F.filter("spans", lambda s: s["kind"].isin(*privacy.PATTERNS))
    return found.select(
        "record.doc_id",
        *[count(kind) for kind in privacy.PATTERNS],
        _list_digest(_span_digest(shaped)).alias("base_sha256"),
        F.concat_ws(",", _span_digest(F.col("spans"))).alias("spans"),
    )


def chat_digest(records: DataFrame, record_column: str, id_column: str) -> DataFrame:
    """Format chat records and report, from the formatted text, what each one holds."""
    ready = chat.canonical_turns(records, record_column).select(
        id_column, "layout", chat.format_turns(F.col("turns")).alias("formatted")
    )
    turns = chat.read_turns(F.col("formatted.text"))
    learned = chat.read_learned(F.col("formatted.text"), F.col("formatted.loss"))
    ready = ready.select(
        id_column, "layout", F.length("formatted.text").cast("long").alias("formatted_chars"), turns.alias("turns"), learned.alias("learned")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return ready.select(
        id_column,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
        "layout",
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose five-word shingles agree to 80 percent or more."""
    return set_join.join_similar(_table(spark, root, "documents"))


def unrepeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Take passages out of every document that an earlier one already holds."""
    left = passages.remove_repeats(_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def uncommon_lines(spark: SparkSession, root: str) -> DataFrame:
    """Take lines that ten or more documents share out of all documents."""
    docs = _table(spark, root, "documents")
    counted = _scratch(spark, "lines")
    lines.add_documents(docs, counted)
    left = lines.drop_common_lines(docs, counted)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Align two tokenizers over all documents, and rate each document's links by how usual they are."""
    aligned = alignment.align_tokens(_table(spark, root, "documents"), default_ranks(), alignment.default_piece_model())
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    rated = alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
