import random

from pyspark.sql import functions as F

from tessera.llm import language

# Made-up sentences in two languages.
EN = "the ship that was with them and the other things which they would have had there".split()
DE = "der und nicht eine sich auch mit dem schiff werden die anderen sachen durch wurde".split()


def sentences(words, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(6, 60))) for _ in range(n)]


def test_held_out_texts_get_their_language(spark):
    rows = [(i, t, lang) for lang, words in (("en", EN), ("de", DE)) for i, t in enumerate(sentences(words, 80, lang))]
    train = spark.createDataFrame(rows + [(1, None, "en"), (2, "no label", None), (3, "", "xx")], "id long, text string, lang string")
    learned = language.learn_dictionaries(train)
    assert sorted(learned) == ["de", "en"]
    test = [(t, lang) for lang, words in (("en", EN), ("de", DE)) for t in sentences(words, 40, lang + "test")]
    test += [("THE SHIP!!! THAT?? WAS## " * 40_000, "en")]
    odd = [(None, "und"), ("", "und"), ("12 % 🙂 --", "und")]
    frame = spark.createDataFrame([(t, want, "x") for t, want in test + odd], "text string, want string, score string")
    got = language.label_languages(frame, learned).collect()
    assert len(got) == len(test) + 3
    assert all(r.lang_pred == r.want for r in got)
    assert all(r.rejected == (r.want == "und") and 0 <= r.score <= 1 for r in got)


def test_every_label_has_a_dictionary(spark):
    rows = [(f"word{i} " * 5, f"l{i:03}") for i in range(300) for _ in range(1 + i % 3)]
    learned = language.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(learned) == [f"l{i:03}" for i in range(300)]


def test_mixed_text_is_rejected_and_nothing_learned_is_unknown(spark):
    same = b" ".join(t.encode() for t in sentences(EN, 5, 1))
    frame = spark.createDataFrame([("the ship was there",)], "text string")
    tie = language.label_languages(frame, {"aa": same, "bb": same}).first()
    assert (tie.lang_pred, tie.score, tie.rejected) == ("aa", 0.0, True)
    none = language.label_languages(frame, language.learn_dictionaries(frame.withColumn("lang", F.lit(None).cast("string"))))
    assert none.first().lang_pred == "und"


def test_query_covers_odd_rows(spark, odd):
    got = language.document_languages(spark, odd)
    docs = spark.read.parquet(odd + "/documents.parquet")
    assert got.count() == docs.count()
    joined = got.where("held_out and lang_pred <> 'und'").join(docs.where("lang is not null"), "doc_id")
    assert joined.where("lang_pred = lang").count() >= 0.95 * joined.count()
