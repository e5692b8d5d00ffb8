"""Quality rules: repetition inside a text, and lines that many documents of a host share.

Lines such as menus, notices and licence texts repeat over a host's documents.
Lines are normalised and hashed, and the distinct documents of a host that hold
one are counted, where copies of a text are one document.  Lines above the limit
are removed, except in the first document that holds them, and a document that
loses most of its text is rejected.

Everything is a DataFrame expression, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvcube.llm.tables import WHITE, doc_id_of, doc_key, saved, small_side

SPACES = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5


def _strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE))


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more; ``hashes`` are sorted (hash, position) pairs."""
    twins = F.filter(hashes, lambda x, i: (F.get(hashes, i - 1)["hash"] == x["hash"]) | (F.get(hashes, i + 1)["hash"] == x["hash"]))
    places = F.array_sort(F.transform(twins, lambda x: x["at"]))
    state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(places, state, lambda s, at: F.struct(
        (at + WINDOW_WORDS).alias("end"), (s["words"] + at + WINDOW_WORDS - F.greatest(s["end"], at)).alias("words")), lambda s: s["words"])


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``body``, a text without nulls) and its word, symbol and repetition counts."""
    words = F.when(_strip(F.col("body")) == "", F.array().cast("array<string>")).otherwise(F.split(_strip(F.col("body")), SPACES))
    lines = F.filter(F.split("body", "\n"), lambda x: _strip(x) != "")
    read = docs.withColumn("words", words).withColumn("full_lines", lines)
    windows = F.when(F.size("words") >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS))))
    read = read.withColumn("windows", F.coalesce(windows, F.array().cast("array<bigint>")))
    # Only texts that repeat a window need the positions.
    pairs = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    read = read.withColumn("pairs", pairs)
    return read.select(
        *docs.columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeated_words(F.col("pairs")), F.lit(0)).cast("long").alias("n_repeat_words"))


def quality_rules(docs: DataFrame, min_words: int = 10, max_repeated_percent: int = 20, max_line_share: float = 0.01,
                  min_line_documents: int = 10, max_removed_share: float = 0.5) -> DataFrame:
    """Judge each document and clean its text.

    A line is removed when more than ``max_line_share`` of its host's distinct
    texts, and at least ``min_line_documents`` of them, hold it, unless this is
    the host's first document with the line.  The host is ``source``; null is
    a host of its own.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too
    short or repetitive), ``removed_chars``, ``kept``, ``clean_text`` and the
    whole row as ``document``.  A null text is an empty one and is rejected as too
    short.  Rows that share an id are judged each by its own text, and lose the
    shared lines of all of them.  An empty table gives no rows.
    """
    body = docs.select(doc_key(), F.col("source").cast("string").alias("source"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("body"),
                       F.struct("*").alias("document"))
    # The key of a line: its hash after stripping and lower-casing.
    key = lambda line: F.xxhash64(F.lower(_strip(line)))
    lines = body.select("doc_id", "source", F.xxhash64("body").alias("copy"), F.explode(F.transform(
        F.filter(F.split("body", "\n"), lambda x: _strip(x) != ""), lambda x: F.struct(key(x).alias("line"), F.length(x).alias("chars")))).alias("l"))
    lines = lines.select("doc_id", "source", "copy", "l.line", "l.chars")
    hosts = body.groupBy("source").agg(F.count_distinct(F.xxhash64("body")).alias("texts"))
    texts = lines.groupBy("source", "line", "copy").agg(F.min("doc_id").alias("first_id"))
    shared = texts.groupBy("source", "line").agg(F.count(F.lit(1)).alias("n"), F.min("first_id").alias("first_id")).where(F.col("n") >= min_line_documents)
    limits = small_side(saved(hosts.select(F.col("source").alias("host"), "texts"), "host-texts"))
    frequent = shared.join(limits, F.col("source").eqNullSafe(F.col("host"))).where(F.col("n") > max_line_share * F.col("texts"))
    frequent = small_side(saved(frequent.select("host", F.col("line").alias("shared_line"), "first_id"), "frequent-lines"))
    removed = lines.join(frequent, F.col("source").eqNullSafe(F.col("host")) & (F.col("line") == F.col("shared_line")) & (F.col("doc_id") > F.col("first_id")))
    removed = removed.groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_set("line").alias("cut_lines"))
    removed = small_side(saved(removed, "removed-lines"))
    judged = text_measures(body.join(removed, F.col("doc_id") == F.col("cut_id"), "left"))
    clean = F.when(F.col("cut_lines").isNull(), F.col("body")).otherwise(F.array_join(
        F.filter(F.split("body", "\n"), lambda x: ~F.array_contains("cut_lines", key(x))), "\n"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    judged = judged.withColumn("clean_text", clean)
    cut = (F.length("body") - F.length("clean_text")).cast("long")
    return judged.select(
        doc_id_of(), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        cut.alias("removed_chars"), (~failed & (cut <= max_removed_share * F.length("body"))).alias("kept"), "clean_text", "document")
