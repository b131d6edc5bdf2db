"""From raw documents to packed training sequences.

Five stages in a row: documents of low quality go, then exact copies, near
copies and passages that repeat across documents, and what is left is packed.
Every stage reads the Parquet table that the one before it wrote.

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet``
and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.components import written
from tickwise.llm.exact import exact_duplicates
from tickwise.llm.jaccard import jaccard_components
from tickwise.llm.packing import pack_documents
from tickwise.llm.paragraphs import repeated_passages, without_paragraphs
from tickwise.llm.quality import labelled_targets, resample
from tickwise.sources.landed import read_table


def _only(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents named by ``doc_id`` and ``text_hash`` in ``rows``."""
    named = rows.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash"))
    return docs.join(named, same, "left_semi")


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that resemble those labelled as good."""
    return resample(docs, labelled_targets(read_table(spark, folder, "labels"))).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each set of equal texts."""
    return _only(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares most runs of five words."""
    groups = jaccard_components(docs, width=5, percent=80)
    return _only(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut paragraphs and passages that an earlier document has; every document stays."""
    cut = without_paragraphs(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all tokens into sequences of 2048."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("quality classifier", select_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below ``folder`` and return the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
