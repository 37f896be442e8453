"""Removal of byte strings that stand in more than one place.

Every window of ``length`` bytes holds an anchor, its smallest k-gram hash.
Neighbouring windows with the same anchor form a run.  A run whose bytes
repeat as a whole is settled by counting.  Runs that share an anchor but
differ somewhere are cut into bands of windows around one common core, the
core becomes a single symbol, and a suffix array over the short strings that
are left shows which windows repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.suffix_array import suffix_array
from tessera.llm.tables import read_text_table
from tessera.llm.text_blocks import PowerTable, as_array, byte_blocks, mixed, prefix_hash, span_hash, window_argmin
from tessera.session import cut_lineage

LENGTH = 400
GRAM = 32
BAND = 16
GROUP_LIMIT = 4096
SORTED_AT_ONCE = 50_000  # symbols

_ALL = (1 << BAND) - 1
# Chinese, Japanese, Thai and Lao put no blanks between words; there each character is a word.
_APART = "\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(f"[{_APART}]|[^\\s{_APART}]+")
_POWERS = PowerTable()
_RUN = pa.struct([("anchor", pa.int64()), ("content", pa.int64()), ("at", pa.int32()), ("start", pa.int32()),
                  ("n", pa.int32())])
_BAND = pa.struct([("content", pa.int64()), ("band", pa.int32()), ("core", pa.int64()), ("left", pa.binary()), ("right", pa.binary())])


def anchor_runs(text: Column | str, length: int = LENGTH) -> Column:
    """The runs of each text: hash and position of the anchor, hash of all bytes covered, first window, windows."""
    @F.arrow_udf("array<struct<anchor long, content long, at int, start int, n int>>")
    def runs(texts: pa.Array) -> pa.Array:
        out = []
        for data, offsets in byte_blocks(texts):
            windows = np.maximum(np.diff(offsets) - length + 1, 0)
            row = np.repeat(np.arange(len(windows)), windows)
            start = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows - offsets[:-1], windows)
            fields = [np.empty(0, np.int64)] * 5
            if len(row):
                hashes = prefix_hash(data, _POWERS)
                at = np.arange(len(data) - GRAM + 1)
                grams = span_hash(hashes, at, at + GRAM, _POWERS)
                anchor = window_argmin(grams, length - GRAM + 1)[start]
                new = np.ones(len(row), np.bool_)
                new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
                first = np.flatnonzero(new)
                count = np.diff(np.append(first, len(row)))
                row, start, anchor = row[first], start[first], anchor[first]
                content = span_hash(hashes, start, start + count - 1 + length, _POWERS)
                content = mixed(content + ((anchor - start).astype(np.uint64) << np.uint64(32)) + count.astype(np.uint64))
                fields = [grams[anchor].view(np.int64), content.view(np.int64), anchor - offsets[row], start - offsets[row],
                          count]
            values = pa.StructArray.from_arrays([pa.array(f, k.type) for f, k in zip(fields, _RUN)], fields=list(_RUN))
            ends = np.searchsorted(row, np.arange(len(windows) + 1))
            out.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values))
        return pa.chunked_array(out, pa.list_(_RUN)).combine_chunks() if out else pa.array([], pa.list_(_RUN))

    return runs(text)


def _packed(text: Column | str) -> Column:
    """UTF-8 bytes of each text, compressed: texts are shuffled twice, and this halves what that moves."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=3)
        return pa.array([packer.compress(t.as_buffer()) if t.is_valid else None for t in texts], pa.binary())

    return pack(text)


def _unpacked(packed: Column | str) -> Column:
    @F.arrow_udf("binary")
    def unpack(texts: pa.Array) -> pa.Array:
        return pa.array([zstandard.decompress(t.as_buffer()) for t in texts], pa.binary())

    return unpack(packed)


def _text_bands(packed: pa.BinaryScalar, runs: pa.ListScalar, length: int) -> list[dict]:
    raw, out = zstandard.decompress(packed.as_buffer()), []
    for r in runs.as_py():
        far = r["at"] - r["start"]
        for band in range((far - r["n"] + 1) // BAND, far // BAND + 1):
            begin = r["at"] - band * BAND
            end = begin - BAND + 1 + length
            core = xxhash.xxh3_64_intdigest(raw[begin:end], band)
            out.append({"content": r["content"], "band": band, "core": core - (1 << 64) if core >> 63 else core,
                        "left": raw[max(0, begin - BAND + 1):begin], "right": raw[end:end + BAND - 1]})
    return out


def _bands(packed: Column | str, runs: Column | str, length: int) -> Column:
    """The windows of each run by distance from the anchor: the hash of their common core and what surrounds it."""
    @F.arrow_udf("array<struct<content long, band int, core long, left binary, right binary>>")
    def bands(texts: pa.Array, found: pa.Array) -> pa.Array:
        return as_array(map(_text_bands, texts, found, repeat(length)), pa.list_(_BAND))

    return bands(packed, runs)


def _repeated_bits(strings: list[str]) -> list[int]:
    """For each string of 2 * BAND - 1 symbols, which of its BAND windows also stand in another one."""
    width = 2 * BAND
    text = "\0".join(strings)
    bits = [0] * len(strings)
    before, seen = -1, ""
    for i in suffix_array(text):
        if i % width < BAND:
            window = text[i:i + BAND]
            if window == seen:
                bits[i // width] |= 1 << i % width
                bits[before // width] |= 1 << before % width
            before, seen = i, window
    return bits


def _sort_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (content, band, core, left, right) ordered by core to rows (content, band, bits) with repeated windows."""
    strings: list[str] = []
    owners: list[list[tuple[int, int]]] = []
    out: list[tuple[int, int, int]] = []
    group: dict[tuple[bytes, bytes], list[tuple[int, int]]] = {}
    core, cores = None, 0

    def close_group() -> None:
        nonlocal cores
        for own in group.values():
            if len(own) > 1:
                out.extend((content, band, _ALL) for content, band in own)
        if len(group) > 1:
            cores += 1
            for (left, right), own in group.items():
                # Absent bytes at a text's edge become a letter of their own; no real window holds them.
                strings.append(left.decode("latin-1").rjust(BAND - 1, "Ā") + chr(0x10000 + cores)
                               + right.decode("latin-1").ljust(BAND - 1, "Ā"))
                owners.append(own)
        group.clear()

    def flush() -> pa.RecordBatch:
        nonlocal cores
        for own, bits in zip(owners, _repeated_bits(strings)):
            if bits and len(own) == 1:
                out.append((*own[0], bits))
        columns = zip(*out) if out else ([], [], [])
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                                           ["content", "band", "bits"])
        strings.clear(), owners.clear(), out.clear()
        cores = 0
        return batch

    for batch in batches:
        for content, band, key, left, right in zip(*(c.to_pylist() for c in batch.columns)):
            if key != core:
                close_group()
                core = key
                if len(strings) * 2 * BAND > SORTED_AT_ONCE or len(out) > SORTED_AT_ONCE:
                    yield flush()
            group.setdefault((left, right), []).append((content, band))
    close_group()
    yield flush()


def _crowded_windows(texts: DataFrame, length: int) -> DataFrame:
    """Repeated windows of runs whose anchor has too many contents for one task: each window is counted by itself."""
    one = F.explode(F.expr("sequence(0, n - 1)"))
    windows = texts.select("content", "at", "start", "text", one.alias("i")).select(
        "content", (F.col("at") - F.col("start") - F.col("i")).alias("offset"),
        F.unhex(F.md5(F.substring("text", F.col("start") + F.col("i") + 1, F.lit(length)))).alias("window"))
    often = windows.groupBy("window").agg(F.count("*").alias("times")).where("times > 1")
    return windows.join(often, "window").select(
        "content", F.floor(F.col("offset") / BAND).cast("int").alias("band"),
        F.expr(f"shiftleft(1, {BAND - 1} - pmod(offset, {BAND}))").alias("bits"))


def _text_cut(packed: pa.BinaryScalar, runs: pa.ListScalar, length: int, min_words: int) -> dict:
    raw = zstandard.decompress(packed.as_buffer()) if packed.is_valid else b""
    repeated = np.zeros(len(raw) + 2, np.bool_)  # by a window's first byte, shifted by one
    for r in runs.as_py() or ():
        if r["bits"] is None:
            repeated[r["start"] + 1:r["start"] + 1 + r["n"]] = True
            continue
        for b in r["bits"]:
            for i in range(BAND):
                begin = r["at"] - b["band"] * BAND - BAND + 1 + i
                if b["bits"] >> i & 1 and r["start"] <= begin < r["start"] + r["n"]:
                    repeated[begin + 1] = True
    change = np.zeros(len(raw) + 1, np.int32)
    for first, after in np.flatnonzero(repeated[1:] != repeated[:-1]).reshape(-1, 2).tolist():
        end = after - 1 + length
        if not min_words or len(_WORD.findall(raw[first:end].decode("utf-8", "ignore"))) >= min_words:
            change[first] += 1
            change[end] -= 1
    inside = np.cumsum(change[:-1]) > 0
    found = {"text": raw.decode() if packed.is_valid else None, "spans": [], "kept": None, "kept_text": None}
    if inside.any():
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        kept = np.frombuffer(raw, np.uint8)[~inside].tobytes()
        found |= {"spans": [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()],
                  "kept": kept, "kept_text": kept.decode("utf-8", "ignore")}
    return found


def _cut(packed: Column | str, runs: Column | str, length: int, min_words: int) -> Column:
    """Each text unpacked, its spans of repeated bytes, and the bytes that are left; null where that is all of them."""
    kind = pa.struct([("text", pa.string()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                      ("kept", pa.binary()), ("kept_text", pa.string())])

    @F.arrow_udf("struct<text string, spans array<struct<start int, end int>>, kept binary, kept_text string>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        return as_array(map(_text_cut, texts, found, repeat(length), repeat(min_words)), kind)

    return cut(packed, runs)


def _text_key(text: Column | str) -> Column:
    """The MD5 of a text as two numbers."""
    return F.struct(*[F.conv(F.substring(F.md5(text), first, 16), 16, -10).cast("long").alias(name)
                      for name, first in (("high", 1), ("low", 17))])


def remove_repeats(docs: DataFrame, text_col: str = "text", group_limit: int = GROUP_LIMIT, length: int = LENGTH,
                   min_words: int = 0) -> DataFrame:
    """``docs`` with the columns spans, kept and kept_text.

    ``spans`` are the repeated byte ranges, ``kept`` the UTF-8 bytes outside
    them, and ``kept_text`` these as text, without characters cut in half.

    A byte is repeated when a string of ``length`` bytes around it also starts
    at another place of any text, the same one included.  All such places are
    cut; with ``min_words``, only unbroken runs of such strings that hold that
    many words, parts of words at their ends included.  ``length`` is more
    than ``GRAM``.  Null and short texts have no spans; repeated rows count as other
    places.  Columns of ``docs`` with these names are replaced.
    """
    long = docs.select(_text_key(text_col).alias("key"), F.col(text_col).alias("text")).where(
        F.octet_length("text") >= length)
    runs = long.select("key", F.explode(anchor_runs("text", length)).alias("r")).select("key", "r.*")
    # Counted where they are found, then brought together by anchor once; most anchors stand alone and go.
    # One place stands for each content.  All its parts are numbers, so they are taken from the same row by hashing:
    # nothing is sorted, and the runs of a text stay together, which halves what is shuffled.
    counted = runs.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), *[F.first(c).alias(c.removeprefix("key.")) for c in ("key.high", "key.low", "at", "start", "n")])
    anchor = Window.partitionBy("anchor")
    contents = cut_lineage(counted.withColumn("contents", F.count("*").over(anchor)).withColumn("all", F.sum("times").over(anchor))
                           .where(F.col("all") > 1).drop("anchor", "all"))
    place = F.struct("content", "at", "start", "n")
    unsettled = contents.where("contents > 1").groupBy(F.struct("high", "low").alias("key")).agg(
        F.collect_list(F.when(F.col("contents") <= group_limit, place)).alias("runs"),
        F.collect_list(F.when(F.col("contents") > group_limit, place)).alias("crowded"))
    texts = long.select("key", _packed("text").alias("packed")).join(unsettled, "key")
    bands = texts.where(F.size("runs") > 0).select(F.explode(_bands("packed", "runs", length)).alias("b")).select(
        "b.*").repartition("core").distinct()
    sorted_bands = bands.sortWithinPartitions("core").mapInArrow(_sort_bands, "content long, band int, bits int")
    crowded = texts.where(F.size("crowded") > 0).select(
        _unpacked("packed").alias("text"), F.explode("crowded").alias("r")).select("text", "r.*")
    partly = sorted_bands.union(_crowded_windows(crowded, length)).groupBy("content").agg(
        F.collect_set(F.struct("band", "bits")).alias("bits"))
    whole = contents.where("times > 1").select("content", F.lit(None).cast("array<struct<band:int,bits:int>>").alias("bits"))
    repeated = whole.union(partly.join(whole, "content", "left_anti"))
    found = runs.join(repeated, "content").groupBy("key").agg(
        F.collect_set(F.struct("at", "start", "n", "bits")).alias("_runs")).withColumnRenamed("key", "_key")
    kept = [c for c in docs.columns if c not in ("spans", "kept", "kept_text") or c == text_col]
    others = [c for c in kept if c != text_col]
    own = docs.select(*others, _text_key(text_col).alias("_key"), _packed(text_col).alias("_packed"))
    cut = own.join(found, "_key", "left").select(*others, _cut("_packed", "_runs", length, min_words).alias("_cut"))
    whole_text = F.coalesce("_cut.text", F.lit(""))
    return cut.select(*[F.col("_cut.text").alias(c) if c == text_col else F.col(c) for c in kept], "_cut.spans",
                      F.coalesce("_cut.kept", whole_text.cast("binary")).alias("kept"),
                      F.coalesce("_cut.kept_text", whole_text).alias("kept_text"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document repeat elsewhere, and a digest of those that do not."""
    found = remove_repeats(read_text_table(spark, data_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
