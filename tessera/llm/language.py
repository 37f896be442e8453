"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language's
dictionary is raw text from a bounded sample of labelled documents; nothing is
trained beyond that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_text_table

SAMPLE_DOCUMENTS = 64  # per language
SAMPLE_CHARS = 2000  # of each of them
DICTIONARY_BYTES = 1 << 16
PIECE_BYTES = 1024
MIN_MARGIN = 0.01
UNKNOWN = "und"

# Short matches matter in text this small, hence a minimum match of three bytes.
_SETTINGS = {"strategy": zstandard.STRATEGY_GREEDY, "min_match": 3, "window_log": 17, "hash_log": 16,
             "chain_log": 16, "search_log": 2}
# ASCII bytes other than letters become blanks.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _letters(text: str) -> bytes:
    """Lower-case letters with single blanks between words."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       sample_documents: int = SAMPLE_DOCUMENTS, sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary of raw text for every label.

    At most ``sample_documents`` texts per label, chosen by their hash, give
    their first ``sample_chars`` characters, so what reaches the driver grows
    with the number of labels only, whatever the number of rows.  Rows without text or label are left out.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null")
    hashed = rows.select("lang", F.xxhash64("text").alias("h"), F.substring("text", 1, sample_chars).alias("text"))
    # Each task hands on one sample for each label and slot, so no other text is shuffled.
    slot = F.pmod("h", F.lit(sample_documents)).alias("slot")
    texts = hashed.groupBy("lang", slot).agg(F.min(F.struct("h", "text")).alias("least")).orderBy("lang", "least.h").select(
        "lang", "least.text").collect()
    found: dict[str, list[bytes]] = {}
    for r in texts:
        found.setdefault(r.lang, []).append(_letters(r.text))
    return {lang: b" ".join(parts)[:DICTIONARY_BYTES] for lang, parts in found.items() if any(parts)}


def _compressors(dictionaries: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
    made = []
    for lang in sorted(dictionaries):
        words = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        made.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=words))
    return made


def identify(text: Column | str, dictionaries: dict[str, bytes]) -> Column:
    """A struct (lang, score) for each text.

    The whole text is compressed, piece by piece, with every dictionary.  The
    language of the smallest result wins; ``score`` is the share of bytes it
    saves against the runner-up, 0 on a tie (the first label then wins) and 1
    when only one language was learned.  A text that is null or has no letter
    is ``und`` with score 0, as is every text when nothing was learned.
    """
    names = sorted(dictionaries)
    made: list[zstandard.ZstdCompressor] = []

    @F.arrow_udf("struct<lang string, score double>")
    def smallest(texts: pa.Array) -> pa.Array:
        if names and not made:
            made.extend(_compressors(dictionaries))
        langs, scores = [], []
        for value in texts:
            letters = _letters(value.as_py() or "")
            if not letters or not names:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            pieces = [letters[i:i + PIECE_BYTES] for i in range(0, len(letters), PIECE_BYTES)]
            sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in made])
            best = int(sizes.argmin())
            rest = np.delete(sizes, best)
            langs.append(names[best])
            scores.append(1.0 - sizes[best] / rest.min() if len(rest) else 1.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    # Bytes beyond ASCII also stand for signs and emoji, so letters are tested on characters.
    text = F.col(text) if isinstance(text, str) else text
    return smallest(F.when(text.rlike(r"\p{L}"), text))


def label_languages(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text",
                    min_margin: float = MIN_MARGIN) -> DataFrame:
    """``docs`` with the columns lang_pred, score and rejected.

    A document is rejected when its language is unknown or when the winner
    saves less than ``min_margin`` against the runner-up.
    """
    found = docs.withColumn("_found", identify(F.col(text_col), dictionaries))
    return found.select(*[docs[c] for c in docs.columns if c not in ("lang_pred", "score", "rejected")],
                        F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"),
                        ((F.col("_found.lang") == UNKNOWN) | (F.col("_found.score") < min_margin)).alias("rejected"))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of ids that is kept for measuring accuracy; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that are not held out."""
    docs = read_text_table(spark, data_dir, "documents")
    learned = learn_dictionaries(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return label_languages(docs.select("doc_id", "text", held_out().alias("held_out")), learned).drop("text")
