"""Alignment of two tokenizers' tokens over the bytes of each text.

Both tokenizers cut the same bytes.  For every token start of one side,
``merge_asof`` finds the token of the other side that covers it, keyed by text;
both directions together give all overlapping pairs, and starts that both sides
share cut the text into groups.  How many documents hold a pair is counted over
the whole table: tasks hand on the distinct pairs of about a megabyte of text,
not one row per token.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm.tables import read_text_table
from tessera.session import cut_lineage

BYTE_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
BUNDLE_CHARS = 1_000_000
# How byte-level vocabularies of this kind split a text into words.
WORD_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# The pattern matcher fails on much longer runs of white space than this.
LONG_RUN = 50_000
_RUNS = re.compile(f"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_RUN},}}")


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _cut_at_runs(text: str) -> Iterator[str]:
    """The text in parts that encode as the whole does: a long run of white space ends a part, but for its last character."""
    at = 0
    for run in _RUNS.finditer(text) if len(text) > LONG_RUN else ():
        if run.end() < len(text):
            yield text[at:run.end() - 1]
            at = run.end() - 1
    yield text[at:]


class TokenizerPair:
    """A byte-level vocabulary (side A) and a SentencePiece model (side B), sent to the tasks as plain data.

    Special tokens are left out of side A, so their strings in a text are
    ordinary text.  The vocabulary must number its tokens in the order of its
    merges; others raise ValueError.
    """

    def __init__(self, vocabulary: str, pieces: bytes):
        spec, letters = json.loads(vocabulary), _byte_letters()
        special = {t["content"] for t in spec.get("added_tokens", ())}
        ids = spec["model"]["vocab"]
        merged = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        if [ids[m.replace(" ", "")] for m in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the vocabulary does not number its tokens in the order of its merges")
        self.ranks = {bytes(letters[c] for c in token): i for token, i in ids.items() if token not in special}
        self.pieces = pieces

    def open(self) -> Aligner:
        return Aligner(self)


class Aligner:
    """The two tokenizers at work in one task."""

    def __init__(self, pair: TokenizerPair):
        self._a = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=pair.ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=pair.pieces)
        self.bytes_a = [b""] * (max(pair.ranks.values()) + 1)
        for token, i in pair.ranks.items():
            self.bytes_a[i] = token
        size = self._b.get_piece_size()
        names = [self._b.id_to_piece(i) for i in range(size)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(names)]
        self._width_a, self._width_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides for each text, a blank before it; none for a text that either side cannot give back."""
        left, right = [], []
        for text, b in zip(texts, self._b.encode([t or "" for t in texts], num_threads=1)):
            source = f" {text}"
            a = [i for part in _cut_at_runs(source) for i in self._a.encode_ordinary(part)] if text else []
            whole = source.encode() if text else b""
            if b"".join(map(self.bytes_a.__getitem__, a)) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
                a = b = []
            left.append(np.array(a, np.int64))
            right.append(np.array(b, np.int64))
        return left, right

    def align(self, texts: list[str | None]) -> Alignment:
        return Alignment(*self.tokens(texts), self._width_a, self._width_b)


def _covering(starts: pd.DataFrame, other: pd.DataFrame) -> np.ndarray:
    """For each start, the place of the other side's token that covers it."""
    found = pd.merge_asof(starts, other.assign(place=np.arange(len(other))), on="at", by="text")
    return found["place"].to_numpy(np.int64)


class Alignment:
    """Tokens of some texts laid over the same bytes.

    ``a`` and ``b`` hold the ids of all texts, one after the other, and
    ``bounds_a`` and ``bounds_b`` where each text's tokens start.  ``first_a``
    and ``first_b`` mark the tokens that open a group.  ``link_a`` and
    ``link_b`` are the places of every two tokens that overlap.
    """

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], width_a: np.ndarray, width_b: np.ndarray):
        self.n = len(a)
        self.a, self.b = (np.concatenate([np.empty(0, np.int64), *side]) for side in (a, b))
        self.bounds_a, self.bounds_b = (np.cumsum([0, *map(len, side)]) for side in (a, b))
        starts_a, starts_b = (np.cumsum(w[ids]) - w[ids] for w, ids in ((width_a, self.a), (width_b, self.b)))
        side_a = pd.DataFrame({"text": np.repeat(np.arange(self.n), np.diff(self.bounds_a)), "at": starts_a})
        side_b = pd.DataFrame({"text": np.repeat(np.arange(self.n), np.diff(self.bounds_b)), "at": starts_b})
        over_a, over_b = _covering(side_a, side_b), _covering(side_b, side_a)
        self.first_a, self.first_b = starts_b[over_a] == starts_a, starts_a[over_b] == starts_b
        # Tokens that start together were found from side A already.
        later = np.flatnonzero(~self.first_b)
        self.link_a = np.concatenate([np.arange(len(self.a)), over_b[later]])
        self.link_b = np.concatenate([over_a, later])
        self.link_text = np.concatenate([side_a["text"].to_numpy(), side_b["text"].to_numpy()[later]])

    def group_texts(self, names: list[str]) -> Iterator[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``names`` holds every id followed by , then | then ;."""
        opens_a, opens_b = np.flatnonzero(self.first_a), np.flatnonzero(self.first_b)
        ends_a, ends_b = np.append(opens_a[1:], len(self.a)), np.append(opens_b[1:], len(self.b))
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        last_a, last_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        if len(opens_a):
            last_a[ends_a - 1], last_b[ends_b - 1] = 1, 2
        # Side A's tokens of a group stand before side B's.
        codes[np.arange(len(self.a)) + np.repeat(opens_b, ends_a - opens_a)] = self.a * 3 + last_a
        codes[np.arange(len(self.b)) + np.repeat(ends_a, ends_b - opens_b)] = self.b * 3 + last_b
        edges = (self.bounds_a + self.bounds_b).tolist()
        for start, end in zip(edges, edges[1:]):
            yield "".join(map(names.__getitem__, codes[start:end].tolist()))[:-1]


def load_tokenizers(folder: str | None = None) -> TokenizerPair:
    """The byte-level and the piece tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_MODEL), encoding="utf-8") as a, open(os.path.join(folder, PIECE_MODEL), "rb") as b:
        return TokenizerPair(a.read(), b.read())


def align(text: Column | str, tokenizers: TokenizerPair) -> Column:
    """A struct of each text's token ids and groups: (a, b, ends_a, ends_b).

    ``ends_a`` and ``ends_b`` say after how many tokens of each side a group
    ends.  All four are empty for a null or empty text, and for one whose bytes
    either side cannot give back.
    """
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner, kind = tokenizers.open(), pa.list_(pa.int32())
        for batch in batches:
            rows = []
            for text in batch:
                found = aligner.align([text.as_py()])
                ends = [np.append(np.flatnonzero(first)[1:], len(first)) if len(first) else first
                        for first in (found.first_a, found.first_b)]
                rows.append((found.a, found.b, *ends))
            yield pa.StructArray.from_arrays([pa.array(list(column), kind) for column in zip(*rows)] if rows
                                             else [pa.array([], kind)] * 4, ["a", "b", "ends_a", "ends_b"])

    return F.arrow_udf(aligned, "struct<a array<int>, b array<int>, ends_a array<int>, ends_b array<int>>")(text)


_DOC = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                  ("n_links", pa.int64()), ("groups_sha256", pa.string())])
_DOC_SQL = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts of about a megabyte at a time; a longer text is alone."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(*batch.columns):
            ids.append(doc.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= BUNDLE_CHARS or len(ids) >= 5000:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _bundle_rows(tokenizers: TokenizerPair):
    """A function that turns documents into one row per bundle: what is known of each, and all pairs linked in it."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = tokenizers.open(), TaskContext.get().partitionId()
        n_b = len(aligner.bytes_b)
        names = [f"{i}{s}" for i in range(max(len(aligner.bytes_a), n_b)) for s in ",|;"]
        for k, (ids, texts) in enumerate(_bundles(batches)):
            found = aligner.align(texts)
            n_a, n_other = np.diff(found.bounds_a), np.diff(found.bounds_b)
            groups = np.diff(np.concatenate([[0], np.cumsum(found.first_a)])[found.bounds_a])
            links = np.bincount(found.link_text, minlength=len(ids))
            hashes = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in found.group_texts(names)]
            pairs, place = np.unique(found.a[found.link_a] * n_b + found.b[found.link_b], return_inverse=True)
            order = np.sort(found.link_text * max(len(pairs), 1) + place)
            held = np.bincount(np.unique(order) % max(len(pairs), 1), minlength=len(pairs))[:len(pairs)]
            steps = np.diff(order % max(len(pairs), 1), prepend=0).astype(np.int32)
            docs = pa.array([dict(zip(_DOC.names, d)) for d in zip(
                ids, n_a.tolist(), n_other.tolist(), groups.tolist(), links.tolist(), hashes)], _DOC)
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{task}-{k}"]), pa.ListArray.from_arrays([0, len(docs)], docs),
                 pa.ListArray.from_arrays([0, len(pairs)], pa.array(pairs // n_b, pa.int32())),
                 pa.ListArray.from_arrays([0, len(pairs)], pa.array(pairs % n_b, pa.int32())),
                 pa.ListArray.from_arrays([0, len(pairs)], pa.array(held, pa.int64())),
                 pa.array([zstandard.ZstdCompressor(1).compress(steps.tobytes())], pa.binary())],
                ["bundle", "docs", "a", "b", "held", "links"])
    return rows


def _with_counts(bundle: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one bundle with sums over their links; ``counts`` has a row for each of its pairs."""
    out = []
    for docs, links in zip(bundle["docs"].combine_chunks(), bundle["links"]):
        place = np.cumsum(np.frombuffer(zstandard.decompress(links.as_py()), np.int32))
        held, best = (np.zeros(counts.num_rows, np.int64) for _ in range(2))
        held[counts["place"].to_numpy()], best[counts["place"].to_numpy()] = counts["held"].to_numpy(), counts["best"].to_numpy()
        columns = dict(zip(_DOC.names, docs.values.flatten()))
        edges = np.cumsum(np.concatenate([[0], columns["n_links"].to_numpy()]))
        for name, value in (("n_best", best), ("count_sum", held)):
            columns[name] = pa.array(np.diff(np.concatenate([[0], np.cumsum(value[place])])[edges]), pa.int64())
        out.append(pa.table(columns))
    return pa.concat_tables(out)


def align_documents(docs: DataFrame, tokenizers: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: tokens, groups and links of both tokenizers, and how common its linked pairs are.

    Columns: doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair is
    the most widespread of its A id, ties included), count_sum (documents that
    hold the pair, summed over the links) and groups_sha256.  Every row is a
    document, repeated and null ids included.  A text without tokens (see
    ``align``) has zeros and an empty digest.
    """
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        _bundle_rows(tokenizers), f"bundle string, docs array<struct<{_DOC_SQL.replace(' ', ':').replace(',:', ',')}>>, "
                                  "a array<int>, b array<int>, held array<long>, links binary")
    bundles = cut_lineage(rows)
    pairs = bundles.select("bundle", F.posexplode(F.arrays_zip("a", "b", "held")).alias("place", "p")).select(
        "bundle", "place", "p.*")
    held = pairs.groupBy("a", "b").agg(F.sum("held").alias("held"))
    # An id has at most as many partners as the other vocabulary has pieces.
    top = held.groupBy("a").agg(F.max("held").alias("top"))
    common = held.join(top, "a").select("a", "b", "held", (F.col("held") == F.col("top")).cast("int").alias("best"))
    known = pairs.drop("held").join(common, ["a", "b"]).select(F.col("bundle").alias("part"), "place", "held", "best")
    return bundles.select("bundle", "docs", "links").groupBy("bundle").cogroup(known.groupBy("part")).applyInArrow(
        _with_counts, f"{_DOC_SQL}, n_best long, count_sum long")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer agree on every document."""
    found = align_documents(read_text_table(spark, data_dir, "documents"), load_tokenizers())
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
