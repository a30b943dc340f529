"""The operators applied to the tables of a root folder, with production parameters.

Each function takes (spark, root), reads ``<root>/<table>.parquet`` as a whole and returns
the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelake.llm import (exact, importance, infill, licences, maintext, near, packing, pieces, quality, rules, secret_scan,
                           warc)
from tastelake.llm import personal_data as pii
from tastelake.sources.lake import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(doc_id):
    """The fifth that a document belongs to; fold 0 is held out from all learning."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """The rows of ``labels`` that may be learned from."""
    return _table(spark, root, "labels").where(_fold(F.col("doc_id")) != 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score from 0 (bad) to 1, predicted."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(docs, training_labels(spark, root))
    return quality.with_quality(docs, model, "score").select(
        "doc_id", F.coalesce(_fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: one row for each piece."""
    return packing.pack_documents(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document: doc_id, class_id, class_size."""
    return near.near_duplicate_classes(_table(spark, root, "documents"))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the plain spans, and all spans."""
    return secret_scan.secret_report(_table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts: one row for each document."""
    return exact.copy_report(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives without repeated payloads, then read back: page_id,
    payload_bytes, payload_digest, record_type, refers_to."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    found = warc.resolve_revisits(warc.read_archives(spark, path, with_payload=False))
    number = lambda c: F.expr(f"try_cast({c} as bigint)")
    return found.select(number("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        number("refers_to").alias("refers_to"))


def piece_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded by a SentencePiece model and decoded again."""
    return pieces.piece_report(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """The line-first quality rules applied to every document."""
    return rules.rule_report(_table(spark, root, "documents"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """All lines of all documents that resemble a licence notice."""
    return licences.licence_notices(_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the patterns' spans, and
    all spans."""
    docs = _table(spark, root, "documents")
    return pii.personal_data_report(docs, pii.fit_tagger(docs))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, and restored from it: one row of digests each."""
    return infill.infill_report(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    return maintext.main_text_report(_table(spark, root, "pages"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents weighted by their likeness to the benchmark's texts, with ranks for the
    twentieth that is drawn."""
    return importance.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
