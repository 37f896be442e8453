"""From raw documents to token ids: the stages of the text pipeline.

Each stage takes the documents that the stage before kept and returns those it
keeps; all but the last return the columns they were given.  ``run`` writes
every stage's result as Parquet under the shared output folder and reads it
back for the next stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, language, pieces, repeats, simhash
from tessera.llm.tables import read_text_table
from tessera.session import new_output_path

PASSAGE_WORDS = 51
# So many words take one byte each at least, and a blank between them.
PASSAGE_BYTES = 2 * PASSAGE_WORDS - 1


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language is unknown or too close to call; null and letterless texts go."""
    learned = language.learn_dictionaries(docs)
    marked = docs.withColumn("_found", language.identify("text", learned))
    return marked.where((F.col("_found.lang") != language.UNKNOWN)
                        & (F.col("_found.score") >= language.MIN_MARGIN)).drop("_found")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-copy group.

    Of several rows with that id one stays.  A group without any id keeps one
    row as well.
    """
    groups = simhash.near_duplicates(docs).where("doc_id <=> component_id")
    first = groups.groupBy("root").agg(F.min("fp").alias("_first"), F.min("doc_id").alias("_id"))
    marked = docs.withColumn("_fp", simhash.fingerprint("text"))
    kept = marked.join(first, (F.col("_fp") == F.col("_first")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return kept.dropDuplicates(["_fp", "doc_id"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of over 50 words that stand in several places; documents with no word left go.

    A character that is cut in half goes whole; ``n_chars`` follows the text.
    """
    cut = repeats.remove_repeats(docs.withColumnRenamed("text", "_text"), "_text", length=PASSAGE_BYTES, min_words=PASSAGE_WORDS)
    kept = cut.withColumn("text", F.when(F.size("spans") == 0, F.col("_text")).otherwise(F.col("kept_text")))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.size("spans") == 0, F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return kept.where(F.col("text").rlike(r"\S")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a window of words with a benchmark item."""
    found = decontaminate.benchmark_overlap(docs, read_text_table(spark, data_dir, "benchmark"))
    return found.where("n_hit = 0").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, with a flag that they decode to its text."""
    return pieces.encode_documents(docs, pieces.load_transducer())


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each run writes to a folder of its own."""
    docs = read_text_table(spark, data_dir, "documents")
    folder = new_output_path(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
