"""Removal of lines that many documents share.

Every line is hashed without the blanks around it and without regard to the
case of A-Z.  Documents are counted per hash; of a line that stands in enough
documents, only the copies in the document with the largest id stay.  What is
left of a text keeps its order and its spelling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.look_up import look_up
from tessera.llm.tables import read_text_table
from tessera.llm.text_blocks import LOWER, NOT_BLANK, PowerTable, byte_blocks, prefix_hash, span_hash
from tessera.session import cut_lineage

MIN_CHARS, MIN_DOCS = 20, 3
_SECOND_BASE = 0xC2B2AE3D27D4EB4F


class _Lines:
    """Lines of one block of texts: their places in the bytes, code points and two hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, tables: tuple[PowerTable, PowerTable]):
        breaks = np.flatnonzero(data == 10)
        # A text of n line breaks has n + 1 lines, and every line but the last ends at a break.
        self.bounds = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
        self.starts, self.ends = (np.empty(self.bounds[-1], np.int64) for _ in range(2))
        inner = np.ones(len(self.starts), np.bool_)
        inner[self.bounds[1:] - 1] = False
        self.ends[inner], self.ends[~inner] = breaks, offsets[1:]
        inner = np.ones(len(self.starts), np.bool_)
        inner[self.bounds[:-1]] = False
        self.starts[inner], self.starts[~inner] = breaks + 1, offsets[:-1]
        solid = np.flatnonzero(NOT_BLANK[data])
        first, last = np.searchsorted(solid, self.starts), np.searchsorted(solid, self.ends)
        filled = last > first
        left, right = self.starts.copy(), self.starts.copy()
        left[filled], right[filled] = solid[first[filled]], solid[last[filled] - 1] + 1
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        self.chars = points[right] - points[left]
        lowered = LOWER[data]
        self.keys = [span_hash(prefix_hash(lowered, t), left, right, t).view(np.int64) for t in tables]


def _tables() -> tuple[PowerTable, PowerTable]:
    return PowerTable(), PowerTable(_SECOND_BASE)


def line_keys(text: Column | str, min_chars: int = MIN_CHARS) -> Column:
    """The distinct lines of at least ``min_chars`` characters in each text, as an array of 128-bit hashes (a, b)."""
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = _tables()
        for texts in batches:
            sizes, parts = [0], [np.empty((2, 0), np.int64)]
            for data, offsets in byte_blocks(texts):
                lines = _Lines(data, offsets, tables)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(lines.bounds))
                rows = np.stack([owner, *lines.keys])[:, lines.chars >= min_chars]
                rows = rows[:, np.lexsort(rows[::-1])]
                new = np.ones(rows.shape[1], np.bool_)
                new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
                sizes += np.bincount(rows[0, new], minlength=len(offsets) - 1).tolist()
                parts.append(rows[1:, new])
            a, b = np.concatenate(parts, axis=1)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()),
                                           pa.StructArray.from_arrays([pa.array(a), pa.array(b)], ["a", "b"]))

    return F.arrow_udf(keys, "array<struct<a long, b long>>")(text)


def without_lines(text: Column | str, dropped: Column | str, min_chars: int = MIN_CHARS) -> Column:
    """A struct (n_lines, n_dropped, kept_text): each text without the lines whose first hash is in ``dropped``."""
    kind = "struct<n_lines long, n_dropped long, kept_text string>"

    def kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tables = _tables()
        for texts, gone in batches:
            row, counts, dropped_lines, out = 0, [], [], []
            for data, offsets in byte_blocks(texts):
                lines, raw = _Lines(data, offsets, tables), data.tobytes()
                for k, (start, end) in enumerate(zip(lines.bounds, lines.bounds[1:])):
                    hashes, at = gone[row], int(offsets[k])
                    row += 1
                    counts.append(int(end - start))
                    if not hashes.is_valid or not len(hashes.values):
                        dropped_lines.append(0)
                        out.append(raw[at:int(offsets[k + 1])])
                        continue
                    stay = ~np.isin(lines.keys[0][start:end], hashes.values.to_numpy()) | (lines.chars[start:end] < min_chars)
                    dropped_lines.append(int((~stay).sum()))
                    places = np.flatnonzero(stay) + start
                    out.append(b"\n".join(raw[s:e] for s, e in zip(lines.starts[places].tolist(), lines.ends[places].tolist())))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(dropped_lines, pa.int64()), pa.array(out, pa.binary()).cast(pa.string())],
                ["n_lines", "n_dropped", "kept_text"])

    return F.arrow_udf(kept, kind)(text, dropped)


def shared_lines(held: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """The rows that lose lines, as (row, dropped), from one row (row, doc, a, b) per document and distinct line."""
    shared = cut_lineage(held.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("last"))
                         .where(F.col("n") >= min_docs))
    found = look_up(held.select("row", "a", "b"), shared, "n", "row")
    return found.where(F.col("last") != F.col("row")).groupBy("row").agg(F.collect_list("a").alias("dropped"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                      min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with the columns n_lines, n_dropped and kept_text.

    A line's key is the line without blanks at its ends, A-Z in lower case.
    Keys of ``min_chars`` characters and more that stand in ``min_docs`` rows
    and more lose all their lines, except in rows with the largest id that
    holds them.  Ids are whole numbers or strings; a row without one comes
    before all others.  A null text is empty and has one empty line.  Columns
    of ``docs`` with the new names are replaced.
    """
    new = ("n_lines", "n_dropped", "kept_text")
    kept = [c for c in docs.columns if c not in new or c in (id_col, text_col)]
    kind = "string" if dict(docs.dtypes)[id_col] == "string" else "long"
    doc = F.col(id_col).cast(kind)
    # Rows with the same id lose the same lines; those without an id are told apart by their text.
    row = F.coalesce(doc, F.xxhash64(text_col).cast(kind)).alias("row")
    held = docs.select(row, doc.alias("doc"), F.explode(line_keys(text_col, min_chars)).alias("key")).select(
        "row", "doc", "key.*")
    joined = docs.select(row, F.struct(*kept).alias("doc")).join(shared_lines(held, min_docs), "row", "left")
    left = joined.select("doc", without_lines(f"doc.{text_col}", "dropped", min_chars).alias("left"))
    return left.select(*[F.col("doc")[c].alias(c) for c in kept], "left.*")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them other documents share, and a digest of what is left."""
    found = drop_shared_lines(read_text_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
