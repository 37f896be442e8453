import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.llm import lines, look_up

BLANKS = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def _by_hand(rows, min_chars=20, min_docs=3):
    """Kept text of each row, line by line."""
    held = defaultdict(list)
    for doc, text in rows:
        for key in {part.strip(BLANKS).translate(LOWER) for part in (text or "").split("\n")}:
            held[key].append(doc)
    out = []
    for doc, text in rows:
        whole = (text or "").split("\n")
        kept = []
        for part in whole:
            key = part.strip(BLANKS).translate(LOWER)
            docs = held[key]
            last = max((d for d in docs if d is not None), default=None)
            if len(key) < min_chars or len(docs) < min_docs or last is None or doc == last:
                kept.append(part)
        out.append((doc, len(whole), len(whole) - len(kept), "\n".join(kept)))
    return out


def test_equals_comparison_line_by_line(spark, texts):
    rng = random.Random(5)
    common = [f"shared line number {i} of the test" for i in range(6)] + ["ÀÉ ligne commune à tous les textes", "short", "", "  "]
    vary = [str, str.upper, str.title, lambda t: f" \t{t}\r", lambda t: f"{t}\x0b "]
    rows = [(i, "\n".join(rng.choice(vary)(rng.choice(common)) if rng.random() < .7 else f"line {rng.random()} of its own text"
                          for _ in range(rng.randint(0, 9)))) for i in range(80)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, common[0] + "\n" + "a long text " * 50_000 + "\n" + common[0]),
             (5, rows[5][1]), (5, common[1]), (None, common[1] + "\n" + common[2]), (None, common[3]), (None, "\n".join(common)), (204, "\x1fedge of a line, kept as it is\x1f")]
    docs = texts(rows).withColumn("row", F.lit(1)).withColumn("dropped", F.lit(2)).repartition(3)
    got = lines.drop_shared_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped", "kept_text"]
    found = [(r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in got.collect()]
    assert sorted(found, key=str) == sorted(_by_hand(rows), key=str)
    named = lines.drop_shared_lines(texts(rows).where("doc_id < 80").withColumn("doc_id", F.format_string("%03d", "doc_id")))
    assert sorted((int(r.doc_id), r.n_lines, r.n_dropped, r.kept_text) for r in named.collect()) == sorted(
        _by_hand([r for r in rows if r[0] is not None and r[0] < 80]))
    assert lines.drop_shared_lines(texts([])).count() == 0


def test_common_lines_are_matched_like_others(texts, monkeypatch):
    monkeypatch.setattr(look_up, "COMMON_KEYS", 2)
    rows = [(i, "\n".join(f"line {k} that many texts of this test share" for k in range(1, 6) if i % k == 0)) for i in range(40)]
    found = [(r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in lines.drop_shared_lines(texts(rows)).collect()]
    assert sorted(found) == sorted(_by_hand(rows))


def test_query_equals_comparison(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    got = lines.document_lines(spark, odd)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    want = [(d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, n, k, t in _by_hand(rows)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
