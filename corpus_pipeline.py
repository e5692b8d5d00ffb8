"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept, and its result is written to shared
storage before the next stage reads it.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcube.llm.exact_dedup import exact_duplicates
from pvcube.llm.mixing import mix_sources
from pvcube.llm.packing import pack_documents
from pvcube.llm.quality import quality_rules
from pvcube.llm.simhash import near_duplicates
from pvcube.llm.tables import documents, saved, small_side


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``; a missing id matches a missing id."""
    kept = small_side(saved(ids.select(F.col("doc_id").alias("_kept_id")).distinct(), "kept-ids"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and remove lines that a host repeats from the others."""
    judged = quality_rules(docs)
    changed = F.col("removed_chars") > 0
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    cleaned = judged.select(F.col("kept").alias("_kept"), *[
        (F.when(changed, new[c]).otherwise(F.col("document")[c]) if c in new else F.col("document")[c]).alias(c) for c in docs.columns])
    # Saved first: a filter on the verdict would otherwise repeat the whole calculation inside its condition.
    return saved(cleaned, "judged").where("_kept").drop("_kept")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _keep(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _keep(docs, near_duplicates(docs, shingle_words=3).where("doc_id <=> component_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share of the words."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("copies").cast("int").alias("_copies"))
    copies = small_side(saved(copies.where("_copies > 0"), "mix"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_mixed_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's subword ids in sequences of fixed length."""
    return pack_documents(docs, with_ids=False)


STAGES = [
    ("quality rules", reject_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
