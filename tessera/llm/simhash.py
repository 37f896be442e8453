"""Near-duplicate documents by SimHash and pigeonring filtering."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import read_text_table
from tessera.llm.text_blocks import LOWER, NOT_BLANK, byte_blocks, word_spans
from tessera.llm.xxh64 import hash_spans
from tessera.session import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SEGMENTS = 8  # of eight bits each
BUCKET_LIMIT = 1024

# For each byte value, a 64-bit word whose byte j is bit j of the value: adding
# such words counts eight bits at once, for up to 255 values.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()
_RUN = 255


def _majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One fingerprint per group of hashes; ``first`` holds each group's start and the total."""
    counts = np.diff(first)
    runs = -(-counts // _RUN)
    full = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint64)
    if not len(full):
        return out
    of_run = np.repeat(np.arange(len(counts)), runs)
    nth = np.arange(len(of_run)) - np.repeat(np.cumsum(runs) - runs, runs)
    lanes = _SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(lanes, first[of_run] + nth * _RUN, axis=0).view(np.uint8).reshape(len(of_run), 64)
    bits = np.add.reduceat(sums, (np.cumsum(runs) - runs)[full], axis=0, dtype=np.int64)
    out[full] = np.packbits(2 * bits > counts[full][:, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def _block_fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    data = LOWER[data]
    starts, ends, word = word_spans(data, offsets, NOT_BLANK)
    lengths = ends - starts
    # Rewrite the words with one space after each, so that a shingle is one span.
    moved = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(int((lengths + 1).sum()), 32, np.uint8)
    source = np.arange(int(lengths.sum())) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    joined[source + np.repeat(moved - starts, lengths)] = data[source]
    words = np.diff(word)
    grams = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(grams)])
    begin = np.arange(first[-1]) + np.repeat(word[:-1] - first[:-1], grams)
    end = begin + np.repeat(np.minimum(words, shingle), grams) - 1
    spans = moved[begin]
    return _majority(hash_spans(joined, spans, moved[end] + lengths[end] - spans, HASH_SEED), first)


def fingerprint(text: Column | str, shingle: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    A-Z are lower-cased; words are split on blanks.  A text of fewer words
    than a shingle is one shingle; one without words (or null) has the
    fingerprint zero.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [_block_fingerprints(*block, shingle) for block in byte_blocks(texts)]
        return pa.array(np.concatenate(parts or [np.empty(0, np.uint64)]).view(np.int64))

    return simhash(text)


def _rotated(value: str, bits: int) -> Column:
    """The word turned right by ``bits``."""
    return F.shiftrightunsigned(value, bits).bitwiseOR(F.shiftleft(value, 64 - bits)) if bits else F.col(value)


def _mask(segments) -> int:
    value = sum(255 << 8 * s for s in segments)
    return value - (1 << 64) if value >> 63 else value


def chain_keys(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Rows (place, key, turned) under which fingerprints within ``max_distance`` bits surely meet.

    The eight segments form a ring.  Two words that differ in d bits have a
    segment from which every chain of l consecutive segments differs in at
    most l * d / 8 bits.  The chain's first segments are therefore equal, and
    of those that follow, up to where two bits may differ, all but one are.
    The equal ones are the key; the word is turned so that the chain starts at
    its lowest segment.
    """
    budget = [length * max_distance // SEGMENTS for length in range(SEGMENTS + 1)]
    equal, one = budget.count(0) - 1, sum(b <= 1 for b in budget) - 1
    tail = range(equal, one)
    choices = [(*range(equal), *some) for some in combinations(tail, max(len(tail) - 1, 0))]
    rows = [F.struct(F.lit(start * len(choices) + n).alias("place"),
                     _rotated("fp", 8 * start).bitwiseAND(F.lit(_mask(choice))).alias("key"),
                     _rotated("fp", 8 * start).alias("turned"))
            for start in range(SEGMENTS) for n, choice in enumerate(choices)]
    return fingerprints.select("fp", F.explode(F.array(*rows)).alias("k")).select("fp", "k.*")


def _within_chain(a: str, b: str, max_distance: int) -> Column:
    """Every chain prefix within its budget; the last prefix is the whole word, the full Hamming check."""
    differ = F.col(a).bitwiseXOR(F.col(b))
    checks = [F.bit_count(differ.bitwiseAND(F.lit(_mask(range(n))))) <= n * max_distance // SEGMENTS
              for n in range(1, SEGMENTS)]
    return reduce(Column.__and__, [*checks, F.bit_count(differ) <= max_distance])


def _crowded_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links among fingerprints so close that a bucket holds too many to pair up.

    Two words at most three bits apart share a word that is within one bit of
    both, once one bit is ignored.  All words that meet at such a (bit, word)
    are within three bits of each other, so a star joins them without pairs,
    and at most 130 distinct ones can meet.  For two bits none is ignored, and
    for one bit the ignored bit is all.
    """
    ignored = F.sequence(F.lit(0), F.lit(63)) if max_distance % 2 else F.array(F.lit(-1))
    flipped = F.sequence(F.lit(-1), F.lit(63)) if max_distance > 1 else F.array(F.lit(-1))
    bit = lambda n: f"if({n} < 0, 0L, shiftleft(1L, {n}))"
    meet = (fingerprints.select("fp", F.explode(ignored).alias("i"))
            .select("fp", "i", F.explode(flipped).alias("j")).where("i <> j or i < 0")
            .select("fp", "i", F.expr(f"(fp & ~{bit('i')}) ^ {bit('j')}").alias("centre"))
            .groupBy("i", "centre").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1))
    return meet.select(F.array_min("fps").alias("u"), F.explode("fps").alias("v")).where("u <> v").distinct()


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE,
                      bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Edges (u, v) that connect all distinct ``fp`` within ``max_distance`` (0 to 3) differing bits.

    Buckets of up to ``bucket_limit`` fingerprints are joined pairwise under
    the chain filter.  The members of larger ones are linked through shared
    neighbours instead, whose number grows only with the members.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    keys = chain_keys(fingerprints, max_distance)
    crowded = cut_lineage(keys.groupBy("place", "key").count().where(F.col("count") > bucket_limit)
                          .select("place", "key"))
    near = _crowded_links(keys.join(crowded, ["place", "key"], "left_semi").select("fp").distinct(), max_distance) \
        if max_distance else fingerprints.select(F.col("fp").alias("u"), F.col("fp").alias("v")).limit(0)
    rest = keys.join(crowded, ["place", "key"], "left_anti")
    a = rest.select("place", "key", F.col("fp").alias("u"), F.col("turned").alias("a"))
    b = rest.select("place", "key", F.col("fp").alias("v"), F.col("turned").alias("b"))
    pairs = a.join(b, (a.place == b.place) & (a.key == b.key) & (a.u < b.v) & _within_chain("a", "b", max_distance))
    return pairs.select("u", "v").union(near)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """One row (id, fp, root, component_id) per document; near copies share ``root``, a fingerprint.

    ``component_id`` is the smallest id reachable over fingerprints that
    differ in at most ``max_distance`` bits.  Exact copies share a fingerprint
    and are folded before any are compared.  Repeated rows stay; null ids are
    ignored when the smallest is chosen, so a component without any id has a
    null ``component_id``; texts without words are near copies of each other.
    """
    marked = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp")))
    distinct = cut_lineage(marked.groupBy("fp").agg(F.min("id").alias("own_id")))
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_distance, bucket_limit))
    linked = distinct.join(roots, distinct.fp == roots.node).select("fp", "own_id", "root")
    lowest = linked.groupBy("root").agg(F.min("own_id").alias("component_id"))
    groups = distinct.join(linked.join(lowest, "root").select("fp", "root", "component_id"), "fp", "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), F.coalesce("component_id", "own_id").alias("component_id"))
    return marked.join(groups, "fp").select(F.col("id").alias(id_col), "fp", "root", "component_id")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy component of every document."""
    found = near_duplicates(read_text_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
