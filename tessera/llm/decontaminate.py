"""Benchmark passages inside training documents, found by winnowing.

Of every window of consecutive words only the smallest k-gram hash is kept as
a fingerprint.  Equal windows keep the same one, so a join of fingerprints
meets every shared window; each hit is then extended to its whole windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_text_table
from tessera.llm.text_blocks import (ALNUM, LOWER, PowerTable, byte_blocks, gram_hash, prefix_hash, span_hash,
                                     window_argmin, word_spans)
from tessera.session import cut_lineage

WINDOW_WORDS = 10
GRAM_WORDS = 5

_POWERS = PowerTable()


def _words(block: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each lower-cased word, and where each text's words begin (and the total)."""
    data = LOWER[block[0]]
    starts, ends, first = word_spans(data, block[1], ALNUM)
    return span_hash(prefix_hash(data, _POWERS), starts, ends, _POWERS), first


def _windows(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the windows of ``length`` words that lie within one text, their texts and fingerprints."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first[:-1], counts)
    k = min(GRAM_WORDS, length)
    grams = gram_hash(words, k)
    chosen = window_argmin(grams, length - k + 1)
    return at, row, grams[chosen[at]] + np.uint64(length)


def _lists(values: pa.Array, row: np.ndarray, rows: int) -> pa.Array:
    """One list per text from values ordered by text."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), values)


def fingerprints(text: Column | str, lengths: list[int]) -> Column:
    """The distinct window fingerprints of each text, for windows of each of ``lengths`` words."""
    @F.arrow_udf("array<long>")
    def winnow(texts: pa.Array) -> pa.Array:
        out = []
        for block in byte_blocks(texts):
            words, first = _words(block)
            prints, rows = [], []
            for length in lengths:
                at, row, prints_of = _windows(words, first, length)
                change = np.ones(len(row), np.bool_)
                change[1:] = (prints_of[1:] != prints_of[:-1]) | (row[1:] != row[:-1])
                prints.append(prints_of[change])
                rows.append(row[change])
            row = np.concatenate(rows or [np.empty(0, np.int64)])
            order = np.argsort(row, kind="stable")
            values = np.concatenate(prints or [np.empty(0, np.uint64)])[order].view(np.int64)
            out.append(_lists(pa.array(values), row[order], len(first) - 1))
        return pa.chunked_array(out, pa.list_(pa.int64())).combine_chunks() if out else pa.array([], pa.list_(pa.int64()))

    return winnow(text)


def window_hashes(text: Column | str, lengths: list[int], prints: Column | None = None) -> Column:
    """The windows of each text: (start, length, print, hash); with ``prints``, only those of its fingerprints."""
    kind = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("print", pa.int64()), ("hash", pa.int64())])

    @F.arrow_udf("array<struct<start int, length int, print long, hash long>>")
    def windows(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out, done = [], 0
        for block in byte_blocks(texts):
            words, first = _words(block)
            found, rows = [], len(first) - 1
            own = wanted.slice(done, rows)
            some = None if own.null_count == rows else np.unique(own.flatten().to_numpy())
            done += rows
            for length in lengths:
                at, row, prints = _windows(words, first, length)
                if some is not None:
                    near = np.isin(prints.view(np.int64), some)
                    at, row, prints = at[near], row[near], prints[near]
                found.append((row, at - first[row], np.full(len(row), length), prints, gram_hash(words, length)[at]))
            row, start, size, prints, hashes = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 5
            order = np.argsort(row, kind="stable")
            fields = [pa.array(start[order], pa.int32()), pa.array(size[order], pa.int32()),
                      pa.array(prints[order].view(np.int64)), pa.array(hashes[order].view(np.int64))]
            out.append(_lists(pa.StructArray.from_arrays(fields, fields=list(kind)), row[order], len(first) - 1))
        return pa.chunked_array(out, pa.list_(kind)).combine_chunks() if out else pa.array([], pa.list_(kind))

    return windows(text, F.lit(None).cast("array<long>") if prints is None else prints)


def word_count(text: Column | str) -> Column:
    """Number of words, where letters, digits and all characters beyond ASCII make words."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        parts = [np.diff(word_spans(LOWER[data], offsets, ALNUM)[2]) for data, offsets in byte_blocks(texts)]
        return pa.array(np.concatenate(parts or [np.empty(0, np.int64)]), pa.int64())

    return count(text)


def _covered(windows: Column) -> Column:
    """Merged (start, end) spans of a sorted array of windows."""
    def add(spans: Column, w: Column) -> Column:
        last, end = F.element_at(spans, -1), w["start"] + w["length"]
        new = lambda start, stop: F.array(F.struct(start.alias("start"), stop.alias("end")))
        joined = F.concat(F.slice(spans, 1, F.size(spans) - 1), new(last["start"], F.greatest(last["end"], end)))
        return F.when((F.size(spans) > 0) & (F.try_element_at(spans, F.lit(-1))["end"] >= w["start"]), joined).otherwise(
            F.concat(spans, new(w["start"], end)))
    return F.aggregate(windows, F.array().cast("array<struct<start:int,end:int>>"), add)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with n_words, n_hit, spans and items: what each document shares with benchmark items.

    A shared window is ``window`` consecutive words of an item that also stand
    in the document; an item of fewer words is one window.  ``spans`` are the
    merged word ranges of all shared windows, ``n_hit`` the words in them, and
    ``items`` the distinct non-null ids of the items concerned, sorted as
    strings.  Null and empty texts have no words and share nothing; repeated
    rows each get their own result.  Columns of ``docs`` with these names are
    replaced.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    items = items.withColumn("n", F.least(word_count("text"), F.lit(window))).where("n > 0")
    lengths = sorted(r.n for r in items.select("n").distinct().collect())  # at most ``window`` values
    passages = cut_lineage(items.select("item", "n", F.explode(window_hashes("text", lengths)).alias("w"))
                           .where("w.length = n").select("item", "w.print", "w.hash").distinct())
    keyed = docs.select(F.unhex(F.md5(text_col)).alias("key"), F.col(text_col).alias("text"))
    met = (keyed.select("key", F.explode(fingerprints("text", lengths)).alias("print"))
           .join(passages.select("print").distinct(), "print", "left_semi")
           .groupBy("key").agg(F.collect_set("print").alias("prints")))
    hits = cut_lineage(
        keyed.join(met, "key").select("key", "prints", F.explode(window_hashes("text", lengths, F.col("prints"))).alias("w"))
        .where(F.array_contains("prints", F.col("w.print"))).select("key", "w.*")
        .join(passages.select("print", "hash").distinct(), ["print", "hash"], "left_semi").distinct())
    spans = hits.groupBy("key").agg(F.collect_set(F.struct("start", "length")).alias("windows")).select(
        "key", _covered(F.array_sort("windows")).alias("spans"))
    named = (hits.select("key", "print", "hash").distinct().join(passages, ["print", "hash"])
             .groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items")))
    found = spans.join(named, "key").select(F.col("key").alias("_key"), F.struct("spans", "items").alias("_found"))
    new = ("n_words", "n_hit", "spans", "items")
    kept = [F.col(c) for c in docs.columns if c not in new]
    own = docs.select(*kept, word_count(F.col(text_col)).alias("n_words"), F.unhex(F.md5(text_col)).alias("_key"))
    none = F.array()
    covered = F.aggregate("_found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return own.join(found, "_key", "left").select(
        *kept, "n_words", F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("_found.spans", none.cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("_found.items", none.cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and whose."""
    found = benchmark_overlap(read_text_table(spark, data_dir, "documents").select("doc_id", "text"),
                              read_text_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
