import random
import re

import pytest
import xxhash

from tessera.llm import simhash
from tessera.llm.components import connected_components


def slow_fingerprint(text, n=3):
    raw = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", raw)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(values, distance=3):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    ordered = sorted(root)
    for i, a in enumerate(ordered):
        for b in ordered[:i]:
            if (a ^ b).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def signed(v):
    return v - (1 << 64) if v >> 63 else v


def test_fingerprints_match_plain_python(texts):
    rng = random.Random(5)
    words = ["Ähre", "the", "A", "x" * 40, " ", "naïve", "\x1c", "Zoo!", "日本"]
    rows = [(i, rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t\n", "  "]).join(rng.choices(words, k=i % 9)))
            for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \t"), (103, "word " * 70_000), (104, " ".join(rng.choices(words, k=2000)))]
    got = texts(rows).select("doc_id", simhash.fingerprint("text").alias("f")).collect()
    assert {r.doc_id: r.f for r in got} == {i: signed(slow_fingerprint(t)) for i, t in rows}


@pytest.mark.parametrize("limit", [1000, 2])
@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_exactly_what_is_near(spark, distance, limit):
    rng = random.Random(distance)
    values = {0, 1, (1 << 64) - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(12)}
    frame = spark.createDataFrame([(signed(v),) for v in values], "fp long")
    found = connected_components(simhash.fingerprint_links(frame, distance, limit)).collect()
    want = slow_components(values, distance)
    groups = {}
    for v in values:
        groups.setdefault(want[v], set()).add(signed(v))
    got = {}
    for r in found:
        got.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in groups.values() if len(g) > 1)


def test_components_of_copies_nulls_and_repeated_rows(texts):
    long = "one two three four five six seven eight nine ten " * 3
    rows = [(7, long), (3, long.upper()), (3, long), (None, long), (9, None), (8, ""), (5, "alone here now"), (None, "b c d")]
    got = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(texts(rows)).collect()]
    assert sorted(got, key=str) == sorted(
        [(7, 3), (3, 3), (3, 3), (None, 3), (9, 8), (8, 8), (5, 5), (None, None)], key=str)
    assert simhash.near_duplicates(texts([])).count() == 0


def test_components_of_long_paths(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(path, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
