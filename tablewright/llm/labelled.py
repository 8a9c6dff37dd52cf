"""Labelled samples and scores of documents, as the classifiers of this package use them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.runs import small_batches

#: Characters of the longest texts that training uses. All texts are scored whole.
LONGEST = 50_000


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text, y`` of up to ``most`` distinct labelled documents of up to ``LONGEST`` characters.

    ``labels`` has ``doc_id`` and a column ``label`` of 0 or 1. Null labels are left out, and of
    differing labels for a document or for equal texts the higher one counts. Repeated rows count
    once, and empty tables give no rows. The labels are sampled by a hash before the texts are
    looked up, so the table that is broadcast has at most ``most`` rows. Other columns are ignored.
    """
    rows = labels.groupBy("doc_id").agg(F.max(label).cast("double").alias("y")).where("doc_id is not null and y is not null")
    sample = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where(F.length("text") <= LONGEST)
    return texts.groupBy("text").agg(F.max("y").alias("y"))


def scored(docs: DataFrame, model: Callable[[pa.Array], list[float]]) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``. The model goes to every task.

    Repeated rows and rows without ``doc_id`` are scored each for itself, null texts as empty
    ones. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            scores = pa.array(shared.value(rows["text"]), pa.float64())
            yield pa.RecordBatch.from_arrays([rows["doc_id"], scores], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(score, "doc_id long, score double")


def without_high_scores(docs: DataFrame, model: Callable[[pa.Array], list[float]], limit: float) -> DataFrame:
    """``docs`` without the rows whose ``text`` scores ``limit`` or more.

    Each row is judged by its text alone, so null ids, repeated rows and other columns stay as
    they are; a null text scores as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            yield rows.filter(pa.array([score < limit for score in shared.value(rows["text"])], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
