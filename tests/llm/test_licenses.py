import random

from tessera.llm import licenses


def slow_places(words):
    parts = [p.split() for p in licenses.PHRASES]
    return sorted((i, n) for n, p in enumerate(parts) for i in range(len(words)) if words[i:i + len(p)] == p)


def slow_notices(words, templates, share):
    size, found = max(len(licenses.words_of(t)) for t, _ in templates), set()
    for start in range(0, max(len(words), 1), size):
        block = set(words[start:start + 2 * size])
        for n, (t, _) in enumerate(templates):
            own = set(licenses.words_of(t))
            if len(block & own) >= share * len(own) - 1e-9:
                found.add((start, n, round(len(block & own) / len(own), 9)))
    return sorted(found)


def test_places_and_notices_match_a_full_scan(texts):
    rng = random.Random(6)
    pool = [w for t, _ in licenses.TEMPLATES for w in licenses.words_of(t)] + ["été", "the", "of"] * 8
    rows = [(i, " ".join(rng.choices(pool, k=rng.choice([0, 5, 40, 300])))) for i in range(60)]
    rows += [(100 + i, f"{'word ' * rng.randint(0, 60)}\n{t.upper()}! more") for i, (t, _) in enumerate(licenses.TEMPLATES)]
    rows += [(200, None), (201, ""), (202, "MIT\nLicense, cc-by cc by mit license"), (202, "MIT\nLicense"), (203, "x " * 60_000 + "mit license"),
             (204, "the mit"), (205, "license apache")]
    for share in (0.8, 0.5):
        got = licenses.find_licenses(texts(rows), containment=share).collect()
        assert len(got) == len(rows)
        for r in got:
            words = licenses.words_of(r.text or "")
            assert r.n_words == len(words)
            assert [(p.start, p.phrase) for p in r.places] == slow_places(words)
            assert [(b.start, b.template, round(b.share, 9)) for b in r.notices] == slow_notices(words, licenses.TEMPLATES, share)
    assert licenses.find_licenses(texts([])).count() == 0


def test_query_labels(spark, odd):
    got = licenses.document_licenses(spark, odd)
    assert got.count() == spark.read.parquet(odd + "/documents.parquet").count()
    assert got.where("n_base > 0 and (labels = '' or score < 1 or first_word > last_word)").count() == 0


def test_each_notice_gets_only_its_own_label(spark, tmp_path):
    """Made-up documents of one notice each."""
    rows = [(t, label) for t, label in licenses.TEMPLATES]
    rows += [("Released under the Apache License", ""), ("This work is licensed under the GNU General Public License, version 2", ""),
             ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "")]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: set(r.labels.split(",")) - set(r.base_labels.split(",")) for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    assert got == {i: {label} - {"", "mit" if "MIT" in t else "", "gpl" if "GNU" in t else ""} for i, (t, label) in enumerate(rows)}
