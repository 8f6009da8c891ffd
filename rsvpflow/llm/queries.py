"""Ready jobs of the corpus operators over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.llm import credentials, fingerprints, mixing, neardup, packing, pii, quality, records, sharding, subwords, warc
from rsvpflow.llm.tokens import default_tokenizer
from rsvpflow.session import new_run_folder
from rsvpflow.sources.tables import read_table


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.measure(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    plan = mixing.mix_plan(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, shards even in documents, equal texts together where they fit."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.find_pii(read_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document, with each source as an owner and each document as a repository."""
    return credentials.find_secrets(read_table(spark, data_dir, "documents"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to record files, then read them back: where each starts and its checksum."""
    folder = new_run_folder(spark, "token-records")
    records.write_tokens(read_table(spark, data_dir, "documents"), folder, default_tokenizer(), end_id=2)
    read = records.read_tokens(records.read_index(spark, folder), folder)
    return read.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sequences of 1,024 token ids."""
    return packing.summary(packing.pack(read_table(spark, data_dir, "documents"), default_tokenizer()))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, then read the archives back."""
    folder = new_run_folder(spark, "page-archive")
    files = warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    number = [F.col(c).cast("long").alias(n) for c, n in (("page", "page_id"), ("refers_to", "refers_to"))]
    return warc.read_warc(files, folder).select(number[0], "payload_bytes", "payload_digest", "record_type", number[1])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return neardup.classes(read_table(spark, data_dir, "documents")).select("doc_id", "class_id")


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labelled documents."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = subwords.train(docs, labels.where(~held_out), "quality")
    found = subwords.score(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
