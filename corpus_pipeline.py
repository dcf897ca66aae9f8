"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns a table, which is
written before the next stage reads it:

1. ``quality``: drop documents that the quality classifier rejects;
2. ``near_duplicates``: keep one document of each group of near copies;
3. ``repeated_passages``: cut passages that an earlier document already holds;
4. ``personal_data``: generalise personal data and the terms that give it away;
5. ``packing``: lay the texts out in sequences of at most 2048 tokens.

All but the last return the columns of the documents; ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrual.llm.packing import packed_documents
from accrual.llm.personal_data import sanitised
from accrual.llm.quality import fold, good_documents
from accrual.llm.simhash import near_duplicates
from accrual.llm.substrings import drop_repeats
from accrual.llm.vocabularies import read_vocabulary
from accrual.session import stored


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed text, where the documents have it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text scores at least 0.7."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return good_documents(docs, labels, fold(4) != 2, 0.7)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group within 3 bits, on 3-word shingles.

    The one with the smallest ``doc_id`` stays. Rows are told apart by id and text, so a row goes
    only for its own text, whatever ids others have; of rows equal in both, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    rows = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle=3, distance=3)
    groups = (rows.groupBy(F.col("doc_id").alias("row_key"))
              .agg(F.any_value(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count("*").alias("n")))
    marked = docs.withColumn("row_key", key).join(groups.where("n > 1 OR NOT stays"), "row_key", "left")
    equal = marked.where("stays").dropDuplicates(["row_key"])
    return marked.where("stays IS NULL").union(equal).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the words of 20-word windows that occur earlier; all documents stay."""
    return _measured(drop_repeats(docs))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data and disclosing terms generalised; all documents stay."""
    return _measured(sanitised(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per piece of a document, with its sequence and its place there."""
    return packed_documents(docs, read_vocabulary("byte_bpe_50k.json"))


STAGES = [("quality", quality), ("near_duplicates", deduplicate), ("repeated_passages", cut_repeats),
          ("personal_data", personal_data), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
