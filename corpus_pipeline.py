"""Training corpus from raw documents: filter, deduplicate, decontaminate, redact and pack.

``STAGES`` lists the steps in order. Each is a function of the session, the documents so far and
the folder of tables; all but the last return the columns of ``documents``. ``run`` applies them,
with each result written as Parquet before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import toxicity
from tablewright.llm.decontamination import remove_passages
from tablewright.llm.documents import table, vocabulary
from tablewright.llm.labelled import labelled_texts, without_high_scores
from tablewright.llm.near_duplicates import drop_near_duplicates
from tablewright.llm.packing import pack_documents
from tablewright.llm.secret_spans import redact_secrets
from tablewright.storage import stored


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` after a step that edits texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents of the folder and drop what scores 0.5 or more."""
    labelled = labelled_texts(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), "toxic", toxicity.MOST_LABELLED)
    return without_high_scores(docs, toxicity.toxicity_model(labelled), 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that are mostly such passages."""
    return _recounted(remove_passages(docs, table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mask in place of every secret."""
    return _recounted(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training windows."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
