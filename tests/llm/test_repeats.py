import random

import pytest

from tessera.llm import repeats
from tessera.llm.suffix_array import suffix_array


def slow_cuts(texts, length=repeats.LENGTH):
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for t in raw:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    out = []
    for t in raw:
        cut = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                cut[i:i + length] = b"\1" * length
        out.append(bytes(b for b, c in zip(t, cut) if not c))
    return out


def test_suffix_array_is_sorted():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices("abcd"[:rng.randint(1, 4)], k=rng.randint(0, 30)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("limit", [4096, 2])
def test_repeats_are_cut_exactly(texts, limit):
    rng = random.Random(limit)
    fresh = lambda n: "".join(rng.choices("abcdefgh éß日 ", k=n))
    passages = [fresh(n) for n in (300, 360, 395, 420, 600, 900)]
    rows = [fresh(rng.randint(0, 300)) + rng.choice(passages) + fresh(rng.randint(0, 300)) for _ in range(40)]
    base = fresh(1500)
    for _ in range(12):  # near copies
        i = rng.randrange(1500)
        rows.append(base[:i] + rng.choice(["", "x", "yz"]) + base[i + 1:])
    block = fresh(450)
    rows += [None, "", "short", "a" * 399, "b" * 400, "b" * 399 + "c", "d" * 2000, block + block, rows[0], rows[0],
             fresh(400), "é" * 300, fresh(100_000) + passages[4][:450]]
    got = repeats.remove_repeats(texts(list(enumerate(rows))), group_limit=limit).collect()
    want = slow_cuts(rows)
    assert len(got) == len(rows)
    for r in got:
        assert bytes(r.kept) == want[r.doc_id], r.doc_id
        assert len((r.text or "").encode()) - len(r.kept) == sum(s.end - s.start for s in r.spans)


def test_passages_are_measured_in_words(texts):
    """Made-up passages: one of 60 characters in a script without blanks, and one of four long words."""
    rng = random.Random(4)
    japanese, latin = "".join(chr(rng.randint(0x3041, 0x3096)) for _ in range(60)), " ".join("abcdefghij"[i] * 40 for i in range(4))
    rows = [f"{i} {i} {passage} {i} {i}" for i in range(3) for passage in (japanese, latin)]
    got = repeats.remove_repeats(texts(list(enumerate(rows))), length=101, min_words=51).collect()
    assert all((japanese in r.text) == bool(r.spans) and japanese not in r.kept_text and (latin in r.text) == (latin in r.kept_text) for r in got)


def test_empty_table(texts):
    assert repeats.remove_repeats(texts([])).count() == 0
