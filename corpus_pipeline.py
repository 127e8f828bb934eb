"""From raw documents to training sequences, in five stages.

Each stage takes what the one before it kept, as a table with the columns of
``documents``, and its decisions take effect: rejected, repeated and
contaminated documents go, personal data is replaced, and the last stage places
the tokens of what is left in training sequences.  Every stage's result is
written as Parquet in the shared checkpoint folder and read again, so a failure
later on repeats one stage only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.llm import decontaminate, packing, privacy, quality, set_join
from shipaudit.llm.tokens import default_ranks
from shipaudit.operators import bounded_broadcast
from shipaudit.session import materialize


#: Bytes that are handed to Python together.  These batches lie outside the executors' heap, several at a time.
BATCH_BYTES = 4 << 20


def _in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage`` with batches that fit beside a full heap, whatever the session's setting."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return run_stage


def _without(docs: DataFrame, key: Column, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in the one column of ``gone``."""
    name = "_gone"
    gone = bounded_broadcast(materialize(gone.toDF(name).distinct()))
    return docs.join(gone, key == gone[name], "left_anti")


@_in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves; null texts are too short."""
    rows = docs.select(F.struct(*docs.columns).alias("record"), "text")
    return quality.repetition_rules(rows, id_column="record").where("kept").select("record.*")


@_in_small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the least id.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    classes = set_join.join_similar(docs.select("doc_id", "text"))
    return _without(docs, docs["doc_id"], classes.where("doc_id <> class_id").select("doc_id"))


@_in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item; equal texts are judged alike, ids don't matter."""
    text = F.xxhash64(docs["text"])
    index = decontaminate.build_index(docs.select(text.alias("key"), "text"), id_column="key")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.find_passages(index, items, id_column="key")
    return _without(docs, text, found.where("n_hit > 0").select("key"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and words that would reveal it; all documents stay."""
    found = privacy.find_private(docs)
    text = F.when(F.size("spans") > 0, privacy.redact(F.col("text"), F.col("spans"))).otherwise(F.col("record.text"))
    masked = found.select("record", text.alias("_text"))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return masked.select(*[changed.get(c, F.col(f"record.{c}")).alias(c) for c in docs.columns])


@_in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training data: token ids of all documents in pieces, each with its place in a sequence."""
    return packing.pack(packing.token_pieces(docs, default_ranks()))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
