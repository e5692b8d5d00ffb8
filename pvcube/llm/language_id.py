"""Language of whole texts by compression.

Each language has a zstandard dictionary of raw content: excerpts of texts
known to be in that language.  A text is compressed with every dictionary, and
the language whose dictionary gives the smallest result wins, because its words
and endings were found there.  Where the runner-up is nearly as small, the
verdict is marked as not accepted.
"""

from __future__ import annotations

import math
import zlib

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvcube.llm.tables import map_rows, text_bytes

UNKNOWN = "und"
#: Bytes compressed at once, so that a long text never outgrows the dictionary's reach.
BLOCK = 4096
#: Lower-cases A-Z; line breaks become spaces, and marks and digits, which every language has, are dropped.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\r", b"abcdefghijklmnopqrstuvwxyz   ")
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalpha())


def letters_of(text: bytes) -> bytes:
    return text.translate(LOWER, MARKS)


class LanguageSizes:
    """Compressed size of a text under the dictionary of each language, most frequent language first."""

    def __init__(self, dictionaries: dict[str, bytes]):
        plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        settings = zstandard.ZstdCompressionParameters(
            window_log=18, chain_log=16, hash_log=16, search_log=3, min_match=4, target_length=16,
            strategy=zstandard.STRATEGY_LAZY, **plain)
        self.compressors = {}
        for lang, content in dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self.compressors[lang] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def sizes(self, text: bytes) -> dict[str, int]:
        plain = letters_of(text)
        blocks = [plain[at : at + BLOCK] for at in range(0, max(1, len(plain)), BLOCK)]
        return {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in self.compressors.items()}


def verdict(sizes: dict[str, int], least_margin: float) -> tuple[str, float, bool]:
    """The language of the smallest size (ties: the first), a score from 0 to 1, and whether the margin is wide enough.

    The score weighs each language by how many bytes it lies above the smallest;
    differences by chance grow with the root of the size.
    """
    best = min(sizes, key=sizes.get)
    others = [size for lang, size in sizes.items() if lang != best]
    scale = math.sqrt(sizes[best]) / 4
    score = 1 / (1 + sum(math.exp((sizes[best] - size) / scale) for size in others))
    return best, score, all(size - sizes[best] >= least_margin * sizes[best] for size in others)


def learn_languages(labelled: DataFrame, texts: int = 400, dictionary_bytes: int = 100_000) -> dict[str, bytes]:
    """Raw-content dictionaries from ``labelled(doc_id, text, lang)``, most frequent language first.

    About ``texts`` texts of each language are drawn by hash, copies one by
    one.  Each gives one excerpt from a hashed place, and a language's excerpts
    add up to about ``dictionary_bytes``, so what reaches the driver is bounded
    by these two and the number of languages.  Rows without text or language
    teach nothing.
    """
    known = labelled.select(
        F.coalesce(F.xxhash64("doc_id", "text"), F.lit(0)).alias("draw"), F.col("text").cast("string"), F.col("lang").cast("string")
    ).where("lang is not null and text rlike '\\\\p{L}'")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    lengths = {lang: math.ceil(dictionary_bytes / min(texts, n)) for lang, n in counts.items()}
    chance = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts / n))])
    drawn = known.where(F.pmod("draw", F.lit(1_000_003)) < chance[F.col("lang")] * 1_000_003)

    def excerpts(batch: pa.RecordBatch) -> dict[str, list]:
        found = []
        for draw, text, lang in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), batch.column(2).to_pylist()):
            plain = letters_of(text)
            at = zlib.crc32(b"%d" % draw) % max(1, len(plain) - lengths[lang] + 1)
            found.append(plain[at : at + lengths[lang]])
        return {"draw": batch.column(0), "lang": batch.column(2), "excerpt": found}

    rows = sorted(map_rows(drawn, "draw long, lang string, excerpt binary", excerpts).collect())
    return {lang: b" ".join(bytes(r.excerpt) for r in rows if r.lang == lang)
            for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.02) -> DataFrame:
    """The language of every whole text.

    One row per row of ``docs``: ``doc_id``, ``lang_pred`` (a language of
    ``dictionaries``), ``score`` (0 to 1) and ``accepted``, false where another
    language's size comes within ``least_margin`` of the smallest.  A text that
    is null, empty or without any letter gives ``und`` with score 0, as does
    every text when there are no dictionaries.  An empty table gives no rows.
    """
    model = []

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        if not model:
            model.append(LanguageSizes(dictionaries))
        found = [verdict(model[0].sizes(text), least_margin) if letters and dictionaries else (UNKNOWN, 0.0, False)
                 for text, letters in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist())]
        langs, scores, accepted = zip(*found) if found else ((), (), ())
        return {"doc_id": batch.column(0), "lang_pred": langs, "score": scores, "accepted": accepted}

    text = F.col("text").cast("string")
    return map_rows(docs.select(F.col("doc_id").cast("long"), text.alias("text"), text.rlike(r"\p{L}").alias("letters")),
                    "doc_id long, lang_pred string, score double, accepted boolean", run)
