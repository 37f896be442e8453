import random
import re

from tessera.llm import decontaminate


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow(text, items):
    doc, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        n = min(10, len(w))
        grams = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i:i + n]) in grams:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(doc), len(hit), sorted(found - {"None"})


def test_every_shared_window_is_found(spark, texts):
    rng = random.Random(3)
    vocabulary = ["a", "B", "c", "Ünit", "7", "日本", "dd"]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([0, 1, 4, 9, 10, 11, 30]))) for i in range(25)] + [(3, text(12)), (99, None), (None, text(11))]
    rows = [(i, text(rng.choice([0, 3, 9, 10, 60]))) for i in range(60)]
    rows += [(100 + i, f"{text(5)} {t} {text(40)}") for i, (_, t) in enumerate(items)]
    rows += [(500, None), (501, ""), (None, items[5][1]), (None, items[5][1]), (502, "x " * 60_000 + items[6][1])]
    for some in (items, [p for p in items if len(words(p[1])) > 8], []):
        got = decontaminate.benchmark_overlap(texts(rows), texts(some, "item_id")).collect()
        assert sorted((str(r.doc_id), r.text or "", r.n_words, r.n_hit, r["items"]) for r in got) == \
            sorted((str(i), t or "", *slow(t, some)) for i, t in rows)
        assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in got)
    assert decontaminate.benchmark_overlap(texts([]), texts(items, "item_id")).count() == 0
