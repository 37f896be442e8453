import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tessera.llm import pieces


@pytest.fixture(scope="module")
def transducer():
    return pieces.load_transducer()


def test_ids_equal_the_tokenizer_librarys(texts, transducer):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    rng = random.Random(1)
    parts = ["a", "t", "th", "ing", " ", "   ", "\n", "é", "ß", "日", "🙂", "\x00", "▁", "<0x41>", "</s>", "12", "ا"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(400)]
    rows += [(900, None), (901, ""), (902, " "), (903, "tokenisation of long texts " * 20_000), (904, "ab" * 50_000), (900, None)]
    got = pieces.encode_documents(texts(rows).withColumn("ids", F.lit("x")), transducer).collect()
    assert len(got) == len(rows)
    for r in got:
        want = model.encode(r.text) if r.text is not None else []
        assert r.ids == want and r.n_ids == len(want)
        assert r.restored == (r.text is not None and "▁" not in r.text)


def test_decoding_odd_ids(spark, transducer):
    rows = spark.createDataFrame([(None,), ([],), ([1, 2],), ([transducer.bytes[0xE2]],)], "ids array<int>")
    assert [r.t for r in rows.select(pieces.decode("ids", transducer).alias("t")).collect()] == [None, "", "", "�"]


def _merge_all(text, score_of):
    """Merge the characters of a text, best score first, and return the parts that are left."""
    parts = [*text]
    while True:
        found = [(-score_of[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in score_of]
        if not found:
            return parts
        at = min(found)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]


def test_neighbours_fit_where_merging_leaves_them_apart_and_each_pair_is_told_in_few_steps():
    class Counted(dict):
        asked = 0

        def get(self, *args):
            self.asked += 1
            return super().get(*args)

    transducer, rng = pieces.load_transducer(), random.Random(6)
    transducer.score_of = scores = Counted(transducer.score_of)
    ids = [i for t, i in transducer.ids.items() if len(t) > 7]
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(2000)]
    for left, right in pairs:
        a, b = transducer.texts[left], transducer.texts[right]
        assert transducer._allowed(left, right) == (_merge_all(a + b, scores) == [a, b])
    for left, right in pairs:
        scores.asked = 0
        transducer._allowed(left, right)
        assert scores.asked < len(transducer.texts[left]) + len(transducer.texts[right])
