"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model file becomes one transducer: the normaliser rewrites blanks, the piece
acceptor reads text and writes ids, characters without a piece fall back to
their bytes, and a pair acceptor gives two neighbouring pieces the weight zero
where the model's merges leave the boundary between them, and infinity
elsewhere.  Composed with a text, one path of finite weight is left: the
model's own segmentation.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from tessera.llm.tables import read_text_table

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
MEMO_ENTRIES = 100_000
NEVER = float("-inf")
_NORMAL, _BYTE, _BPE = 1, 6, 2


class PieceTransducer:
    """A compiled model: plain tables that are sent to the tasks.

    Supports merge-based models with byte fallback and without a character
    map; others raise ValueError.
    """

    def __init__(self, model: bytes):
        proto = model_format.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != _BPE or not proto.trainer_spec.byte_fallback or rules.precompiled_charsmap:
            raise ValueError("only merge-based models with byte fallback and no character map are supported")
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.texts = [p.piece if p.type == _NORMAL else "" for p in proto.pieces]
        self.score_of = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        self.bytes = [0] * 256
        for i, p in enumerate(proto.pieces):
            if p.type == _BYTE:
                self.bytes[int(p.piece[3:5], 16)] = i
        if any(BLANK in t.lstrip(BLANK) for t in self.texts):
            raise ValueError("a piece runs across a word boundary")
        # Every beginning of a piece, with its id if it is one itself.
        self.starts = {t[:n]: -1 for t in self.ids for n in range(1, len(t))} | self.ids
        self.joins: dict[int, bool] = {}
        self.merges: dict[int, tuple[list[float], list[str], list[str]]] = {}

    def normalise(self, text: str) -> str:
        if self.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        return ((" " if self.prefix and text else "") + text).replace(" ", BLANK)

    def _merges(self, piece: int) -> tuple[list[float], list[str], list[str]]:
        """How the characters of a piece merge, best score first.

        The score of every merge, and the first and the last part before it.
        The lists end with the parts that are left, under a score of -infinity.
        """
        found = self.merges.get(piece)
        if found is None:
            parts, score_of = [*self.texts[piece]], self.score_of.get
            found = self.merges[piece] = scores, firsts, lasts = [], [], []
            while True:
                best, at = NEVER, -1
                for i in range(1, len(parts)):
                    score = score_of(parts[i - 1] + parts[i], NEVER)
                    if score > best:
                        best, at = score, i
                scores.append(best), firsts.append(parts[0]), lasts.append(parts[-1])
                if at < 0:
                    break
                parts[at - 1:at + 1] = [parts[at - 1] + parts[at]]
        return found

    def _allowed(self, left: int, right: int) -> bool:
        """Weight of the pair acceptor: True for zero, False for infinity.

        The merges inside both pieces take turns, best score first and the left
        one of equals, until a merge across the boundary is due or none is
        left.  -1 on the left stands for the start or a byte, which nothing
        merges with.
        """
        if len(self.joins) > 3 * MEMO_ENTRIES:
            self.joins.clear()
        scores, firsts, _ = self._merges(right)
        fits = firsts[-1] == self.texts[right]
        if fits and left >= 0:
            before, _, lasts = self._merges(left)
            fits, i, j, score_of = lasts[-1] == self.texts[left], 0, 0, self.score_of.get
            while fits:
                a, b = before[i], scores[j]
                across = score_of(lasts[i] + firsts[j], NEVER)
                if across > a and across >= b:
                    fits = False
                elif a == b == NEVER:
                    break
                elif a >= b:
                    i += 1
                else:
                    j += 1
        self.joins[left << 20 | right] = fits
        return fits

    def path(self, text: str) -> list[int]:
        """Ids along the shortest path through the transducer composed with normalised ``text``.

        Longer pieces are tried first.  Only one path has a finite weight, so
        the first one to reach the end is the shortest, and a position that
        once led nowhere never has to be tried again.
        """
        n, at, left, reached = len(text), 0, -1, True
        piece_at, joins, dead = self.starts.get, self.joins, set()
        arcs, ends, line = [], [0], [-1]
        while at < n:
            if reached:
                # Ends and ids of all pieces that start here, the longest last; -1 for a character without a piece.
                end, piece = at + 1, piece_at(text[at], -1)
                here, last = [(end, piece)], n if piece >= 0 else end
                while end < last:
                    end += 1
                    piece = piece_at(text[at:end])
                    if piece is None:
                        break
                    if piece >= 0:
                        here.append((end, piece))
                arcs.append(here)
            while here:
                end, piece = here.pop()
                if end in dead:
                    continue
                fits = piece < 0 or joins.get(left << 20 | piece)
                if fits or fits is None and self._allowed(left, piece):
                    at, left, reached = end, piece, True
                    ends.append(end), line.append(piece)
                    break
            else:
                dead.add(at)
                arcs.pop(), ends.pop(), line.pop()
                here, at, left, reached = arcs[-1], ends[-1], line[-1], False
        del line[0]
        if -1 not in line:
            return line
        out = []
        for begin, end, piece in zip(ends, ends[1:], line):
            out += [piece] if piece >= 0 else [self.bytes[b] for b in text[begin:end].encode()]
        return out


class _Memo(dict):
    """Packed ids of the words a task has met, emptied when full; it goes when the task ends."""

    def __init__(self, transducer: PieceTransducer):
        super().__init__()
        self._transducer = transducer

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        found = self[word] = np.array(self._transducer.path(word), np.int32).tobytes()
        return found


# No piece runs across a word boundary, so the path through a text is that of its words.
_WORD = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")


def _encoded(texts: pa.Array, transducer: PieceTransducer, memo: _Memo) -> pa.ListArray:
    packed = [b"".join(map(memo.__getitem__, _WORD.findall(transducer.normalise(t.as_py() or "")))) for t in texts]
    offsets = np.cumsum([0, *(len(p) // 4 for p in packed)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _decoded(arrays: pa.ListArray, transducer: PieceTransducer) -> list[str | None]:
    written = [t.replace(BLANK, " ").encode() for t in transducer.texts]
    for value, piece in enumerate(transducer.bytes):
        written[piece] = bytes([value])
    out = []
    for value in arrays:
        if not value.is_valid:
            out.append(None)
            continue
        text = b"".join(map(written.__getitem__, value.values.to_numpy(zero_copy_only=False).tolist()))
        out.append(text[int(transducer.prefix and text[:1] == b" "):].decode("utf-8", "replace"))
    return out


def encode(text: Column | str, transducer: PieceTransducer) -> Column:
    """The ids of each text; none for a null or empty one."""
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = _Memo(transducer)
        for texts in batches:
            yield _encoded(texts, transducer, memo)

    return F.arrow_udf(code, "array<int>")(text)


def decode(ids: Column | str, transducer: PieceTransducer) -> Column:
    """The text of each array of ids; broken byte sequences become replacement characters, null stays null."""
    return F.arrow_udf(lambda arrays: pa.array(_decoded(arrays, transducer), pa.string()), "string")(ids)


def _round_trip(text: Column | str, transducer: PieceTransducer) -> Column:
    """Ids of each text and whether they decode to it, in one pass."""
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = _Memo(transducer)
        for texts in batches:
            ids = _encoded(texts, transducer, memo)
            same = [a == b.as_py() for a, b in zip(_decoded(ids, transducer), texts)]
            yield pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["ids", "restored"])

    return F.arrow_udf(code, "struct<ids array<int>, restored boolean>")(text)


def load_transducer(path: str | None = None) -> PieceTransducer:
    """Compile the model at ``path``; by default the 32,000-piece model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as model:
        return PieceTransducer(model.read())


def encode_documents(docs: DataFrame, transducer: PieceTransducer, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ids, n_ids and restored.

    ``restored`` tells whether decoding gives the text back; for a null text,
    which has no ids, it is false.  Columns of ``docs`` with these names are
    replaced.
    """
    new = ("ids", "n_ids", "restored")
    kept = [c for c in docs.columns if c not in new or c == text_col]
    coded = docs.select(*kept, _round_trip(text_col, transducer).alias("_coded"))
    return coded.select(*kept, "_coded.ids", F.size("_coded.ids").alias("n_ids"), "_coded.restored")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return encode_documents(read_text_table(spark, data_dir, "documents").select("doc_id", "text"),
                            load_transducer()).drop("text")
