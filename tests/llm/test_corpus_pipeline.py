import random

import corpus_pipeline
from pyspark.sql import functions as F


def text(rng, n, letters):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def test_stages_keep_clean_documents(spark, tmp_path):
    """Made-up texts in two alphabets: copies, a leaked benchmark item and a shared passage among clean ones."""
    rng = random.Random(4)
    alphabets = {"aa": "abcdefgh", "bb": "nopqrstu"}
    rows = [(i, text(rng, 80, alphabets[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    item, passage = text(rng, 15, "abcdefgh"), text(rng, 120, "abcdefgh")
    rows += [(100, rows[0][1], "aa"), (1, rows[1][1], "bb"), (None, rows[3][1], "bb")]
    rows += [(102, text(rng, 60, "abcdefgh") + " " + item, "aa")]
    rows += [(103 + i, f"{text(rng, 90, 'abcdefgh')} {passage} {text(rng, 90, 'abcdefgh')}", "aa") for i in range(2)]
    rows += [(110, None, "aa"), (111, "", None), (112, "12 34", "aa"), (None, text(rng, 50, "nopqrstu"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").select(
        "*", F.lit("s").alias("source"), F.length("text").cast("int").alias("n_chars"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(40)) | {103, 104, None}
    assert all(passage[50:500] not in r.text and r.restored and r.n_chars == len(r.text) for r in got.values())
    assert all(got[i].text == rows[i][1] for i in range(40))


def test_short_words_make_a_passage_too(spark):
    """Made-up texts that share 55 words in under 400 bytes, or only 40 words."""
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 5))) for _ in range(n))
    long, short, tiny = words(55), words(40), " ".join(rng.choices("abcdefgh", k=55))
    assert len(long) < 400
    rows = [(3 * i + k, f"{words(60)} {shared} {words(60)}") for i in range(3) for k, shared in enumerate((long, short, tiny))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    for i, t in rows:
        assert got[i] == t if i % 3 == 1 else (long, tiny)[i % 3 // 2] not in got[i] and len(got[i].split()) in range(119, 123)


def test_stages_accept_empty_documents(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
