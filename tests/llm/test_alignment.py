import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import alignment


@pytest.fixture(scope="module")
def pair():
    return alignment.load_tokenizers()


def _sides(text):
    """Tokens of both sides as (id, first byte, last byte), from the tokenizers' own libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_MODEL))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_MODEL))
    letters, source, out = alignment._byte_letters(), f" {text}".encode(), []
    ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    for ids, written in ((ids_a, [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]),
                         (ids_b, [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                                  else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b])):
        if b"".join(written) != source:
            return [], []
        at, side = 0, []
        for i, w in zip(ids, written):
            side.append((i, at, at + len(w)))
            at += len(w)
        out.append(side)
    return out


def _by_hand(rows):
    sides = [_sides(t) if t else ([], []) for _, t in rows]
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in sides]
    held = Counter(p for found in links for p in set(found))
    top = {}
    for (x, _), n in held.items():
        top[x] = max(n, top.get(x, 0))
    out = []
    for (doc, _), (a, b), found in zip(rows, sides, links):
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [[",".join(str(t[0]) for t in side if lo < t[2] <= hi) for side in (a, b)] for lo, hi in zip([0, *cuts], cuts)]
        digest = hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else ""
        out.append((doc, len(a), len(b), len(cuts), len(found), sum(held[p] == top[p[0]] for p in found),
                    sum(held[p] for p in found), digest))
    return out


def test_alignment_equals_comparison_of_all_tokens(spark, texts, pair):
    rng = random.Random(3)
    parts = ["un", "believ", "able ", "tion", " ", "  ", "\n", "é", "日本", "🙂", "<|endoftext|>", "</s>", "12,5", "مر", "\x00"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 25)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " "), (103, "a ▁ b"), (104, rows[0][1]), (104, rows[0][1]), (None, "no id")]
    got = alignment.align_documents(texts(rows).repartition(3), pair)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    found = [(*r[:5], *r[6:], r[5]) for r in got.collect()]
    assert sorted(found, key=str) == sorted(_by_hand(rows), key=str)
    assert alignment.align_documents(texts([]), pair).count() == 0


def test_groups_of_a_text(texts, pair):
    rows = texts([(1, "unbelievable 日本"), (2, None), (3, "word " * 200_000), (4, " " * 1_500_000 + "end")])
    got = {r.doc_id: r.g for r in rows.select("doc_id", alignment.align("text", pair).alias("g")).collect()}
    a, b = _sides("unbelievable 日本")
    assert got[1].a == [t[0] for t in a] and got[1].b == [t[0] for t in b]
    assert [a[n - 1][2] for n in got[1].ends_a] == [b[n - 1][2] for n in got[1].ends_b] == sorted({t[2] for t in a} & {t[2] for t in b})
    assert got[2].a == got[2].b == got[2].ends_a == [] and len(got[3].ends_a) > 100_000
    assert len(got[4].a) == 1_500_001


def test_query_has_its_columns(spark, odd):
    rows = alignment.document_alignments(spark, odd)
    assert rows.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert rows.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
