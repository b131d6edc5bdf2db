"""The operators of this package applied to whole tables below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import paragraphs
from tickwise.llm.exact import exact_duplicates
from tickwise.llm.jaccard import jaccard_components
from tickwise.llm.packing import pack_documents
from tickwise.llm.quality import labelled_targets, resample
from tickwise.llm.sharding import shard_documents
from tickwise.llm.token_counts import count_tokens
from tickwise.llm.tokens import token_digests
from tickwise.llm.toxicity import CUT, toxicity_scores, train_on_labels
from tickwise.llm.warc import read_archives, with_references, write_archives
from tickwise.llm.whitening import fit_whitening, whitened
from tickwise.session import new_work_dir
from tickwise.sources.landed import read_table


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens, with a checksum per piece."""
    packed = pack_documents(read_table(spark, folder, "documents"), capacity=2048)
    return packed.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    return token_digests(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records found when reading them back."""
    path = new_work_dir(spark, "archives")
    write_archives(with_references(read_table(spark, folder, "pages")), path)
    return read_archives(spark, path).drop("payload")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards by their identifier."""
    placed = shard_documents(read_table(spark, folder, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         "grown_shard")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each set of equal texts stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, trained on two thirds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_on_labels(docs, labels.where(~held_out))
    return toxicity_scores(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that resemble those labelled as good."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return resample(docs.select("doc_id", "text"), labelled_targets(labels)).select("doc_id", "log_weight")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The paragraphs and passages of all documents that repeat an earlier one."""
    return paragraphs.repeated_passages(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in groups that shared runs of four words connect."""
    return jaccard_components(read_table(spark, folder, "documents"), width=4, percent=85)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of all embeddings; ``deviation`` is NULL where no 64-bit integer holds it."""
    vectors = read_table(spark, folder, "embeddings")
    return whitened(vectors, fit_whitening(vectors)).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of all documents, and which exceed a context of 1024 tokens."""
    return count_tokens(read_table(spark, folder, "documents")).withColumn("over_limit", F.col("n_tokens") > 1024)
