"""The corpus operators over a data folder's whole ``documents`` table, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcube.llm.exact_dedup import exact_duplicates
from pvcube.llm.language_id import identify_languages, learn_languages
from pvcube.llm.language_model import score_texts
from pvcube.llm.line_dedup import drop_repeated_lines
from pvcube.llm.mixing import mix_sources
from pvcube.llm.packing import default_vocabulary, pack_documents
from pvcube.llm.passage_dedup import drop_repeated_passages
from pvcube.llm.quality import quality_rules
from pvcube.llm.simhash import near_duplicates
from pvcube.llm.tables import documents
from pvcube.llm.token_files import read_token_files, write_token_files
from pvcube.llm.toxicity import judge_toxicity
from pvcube.llm.whitening import whiten
from pvcube.session import scratch_folder
from pvcube.sources.tables import read_table


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, those dropped as repeats, and the digest of the rest."""
    return drop_repeated_lines(documents(spark, folder)).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _held_out(folds: int) -> F.Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labelled ones never trains the model."""
    labels = read_table(spark, folder, "labels").where(~_held_out(5))
    scored = judge_toxicity(documents(spark, folder), labels)
    return scored.select("doc_id", _held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of each document; a tenth of the documents is never learned from."""
    scored = score_texts(documents(spark, folder), ~_held_out(10), default_vocabulary())
    return scored.select("doc_id", _held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mix_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take of each document so that sources come to their target shares."""
    return mix_sources(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates(documents(spark, folder))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of each document and whether it is kept."""
    return quality_rules(documents(spark, folder)).drop("clean_text", "document")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of each document and the one that stays."""
    return exact_duplicates(documents(spark, folder))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and offset of each piece of each document."""
    return pack_documents(documents(spark, folder), with_ids=False)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read every document back from them."""
    target = scratch_folder(spark, "token-ids")
    return read_token_files(*write_token_files(documents(spark, folder), target, default_vocabulary("word_bpe_49k.json")))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and spans of each document that repeat elsewhere, and the digest of the rest."""
    found = drop_repeated_passages(documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a fifth of the documents is never learned from."""
    docs = documents(spark, folder)
    found = identify_languages(docs, learn_languages(docs.where(~_held_out(5))))
    return found.select("doc_id", _held_out(5).alias("held_out"), "lang_pred", "score", "accepted")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the four leading principal components, scaled to variance one."""
    return whiten(read_table(spark, folder, "embeddings"))
