"""The jobs of this package over a folder of tables: ``documents``, ``labels`` and so on."""

from __future__ import annotations

import os
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import quality, toxicity
from tablewright.llm.decontamination import find_passages
from tablewright.llm.embedding_links import embedding_links
from tablewright.llm.language import identify_languages, language_model
from tablewright.llm.labelled import labelled_texts, scored
from tablewright.llm.manifest import dataset_manifest, folded, row_digest
from tablewright.llm.near_duplicates import near_duplicates
from tablewright.llm.packing import pack_documents
from tablewright.llm.page_content import extract_main_text
from tablewright.llm.secret_spans import PATTERNS, count_kind, listed, secret_spans
from tablewright.storage import stored
from tablewright.llm.token_files import read_token_files, write_token_files
from tablewright.llm.vector_codes import vector_codes


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to seekable files and digest what is read back."""
    index = write_token_files(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), end_id=2)
    ids = F.col("ids")
    return read_token_files(index).select(
        "doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into windows of 2048 tokens and digest each piece."""
    pieces = pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), width=3, similarity=0.85).drop("text_key")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.9 and group what links join."""
    return embedding_links(table(spark, folder, "embeddings"), cosine=0.9)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in passages of ten or more words that the benchmark has too."""
    found = find_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    hit = F.expr("aggregate(zip_with(passages.ends, passages.starts, (b, a) -> b - a), 0L, (x, y) -> x + y)")
    items = F.col("passages.item_ids")
    listed = F.array_join(F.array_sort(items.cast("array<string>")), ",")
    return found.select(
        "doc_id", "passages.n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def _held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept apart from training, by a hash of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _classified(spark: SparkSession, folder: str, label: str, most: int, train: Callable, least: float) -> DataFrame:
    """Train on the labelled documents that aren't held out, then score all of them."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train(labelled_texts(docs, labels.where(~_held_out()), label, most))
    result = scored(docs, model)
    return result.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality; from 0.7 on a document counts as good."""
    return _classified(spark, folder, "quality", quality.MOST_LABELLED, quality.quality_model, 0.7)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity; from 0.3 on a document counts as toxic."""
    return _classified(spark, folder, "toxic", toxicity.MOST_LABELLED, toxicity.toxicity_model, 0.3)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List the secrets in all documents, with a digest of those that the patterns find."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] < len(PATTERNS))
    counts = [count_kind(spans, kind).alias(f"n_{kind}") for kind in PATTERNS]
    found = secret_spans(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all embeddings in four bytes each, with the codes' errors by row and by label."""
    codes, codebooks = vector_codes(table(spark, folder, "embeddings"))
    codes = stored(codes)
    errors = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    numbers = ",".join(str(x) for codebook in codebooks for x in codebook.ravel().tolist())
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256")
    )


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the manifest of all documents by language, then check each against it.

    A third of the documents, chosen by a hash of the id, is checked with its capitals changed to
    small letters, which the manifest must notice.
    """
    docs, columns = table(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars"]
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select(
        "doc_id", "lang", row_digest(*columns, "text").alias("leaf"), F.when(chosen, row_digest(*columns, changed)).alias("changed")
    )
    siblings = F.aggregate("witness", F.lit(""), lambda text, level: F.concat(text, level["before"], level["after"]))
    proved = dataset_manifest(leaves, "lang", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("changed", "leaf"), "witness").alias("folded_root"),
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from the documents that aren't held out, then identify that of all of them."""
    docs = table(spark, folder, "documents")
    model = language_model(docs.where(~_held_out()))
    return identify_languages(docs.select("doc_id", _held_out().alias("held_out"), "text"), model)
