"""Artist ids that look like misspellings of a better-known artist.

Two names that differ by one character are equal once that character is taken
out.  So every name is entered under itself and under each of its shortened
forms, and an entry only keeps the best-known artist filed there: the work
grows with the length of the names, never with the number of alike pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.io import result_path, write_and_reload, write_table
from tessera.plans import music
from tessera.session import cut_lineage

MIN_LENGTH = 8


def _entry(kind: str, *parts: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", F.lit(kind), *parts)))


def _entries(min_length: int) -> Column:
    """Where a name is filed (``give``), where it looks for others (``take``), and how far these are."""
    name, size = F.col("name"), F.length("name")

    def entry(distance: int, give: Column, take: Column) -> Column:
        return F.struct(F.lit(distance).alias("distance"), give.alias("give"), take.alias("take"))

    def shortened(i: Column) -> Column:
        rest = F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, size))
        replaced = _entry("replaced", i.cast("string"), rest)
        return F.array(entry(1, replaced, replaced), entry(1, _entry("longer", rest), _entry("shorter", rest)))

    itself = _entry("equal", name)
    whole = F.array(entry(0, itself, itself), entry(1, _entry("shorter", name), _entry("longer", name)))
    forms = F.flatten(F.transform(F.sequence(F.lit(1), size), shortened))
    return F.when(size >= min_length, F.concat(whole, forms)).otherwise(F.slice(whole, 1, 1))


def better_known_namesakes(names: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """For each artist the best-known one with the same name or, for long names, one character apart.

    ``names`` have the columns artist_id, name and n_listeners, with one row or
    more per artist.  Ties in listeners go to the smaller id.  Artists without
    a better-known match have no row.
    """
    known = F.struct((-F.col("n_listeners")).alias("down"), F.col("artist_id").alias("id"))
    named = names.select(known.alias("artist"), F.lower("name").alias("name")).where("name != ''").distinct()
    filed = named.select("artist", F.inline(_entries(min_length)))
    best = filed.groupBy(F.col("give").alias("take")).agg(F.min("artist").alias("best"))
    matches = filed.join(best, "take").where(F.col("best") < F.col("artist"))
    chosen = matches.groupBy("artist").agg(F.min(F.struct("best", "distance")).alias("m"))
    return chosen.select(F.col("artist.id").alias("alias_id"), F.col("m.best.id").alias("canonical_id"), "m.distance",
                         (-F.col("m.best.down")).alias("n_listeners"))


def artist_alias_suggestion_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                min_length: int = MIN_LENGTH) -> DataFrame:
    """Whole job: artists that are no alias yet, each with the better-known artist it may be a misspelling of.

    The suggestions are also written as alias lines, in a table that the alias
    ingestion reads.  A suggestion always leads to a better-known artist, so
    following them never goes in a circle.
    """
    listeners = music.canonical_plays_frame(spark, data_dir).groupBy("artist_id").agg(
        F.count_distinct("user_id").alias("n_listeners"))
    aliases = music.alias_frame(spark, data_dir).select(F.col("alias_id").alias("artist_id"))
    names = music.names_frame(spark, data_dir).join(aliases, "artist_id", "left_anti").join(listeners, "artist_id", "left")
    known = cut_lineage(names.select("artist_id", "name", F.coalesce("n_listeners", F.lit(0)).alias("n_listeners")))
    found = write_and_reload(better_known_namesakes(known, min_length), result_path(spark, out_dir, "alias_suggestions"))
    write_table(found.select(F.concat_ws("\t", "alias_id", "canonical_id").alias("line")),
                result_path(spark, out_dir, "suggested", "artist_alias_lines.parquet"))
    return found


ALIAS_SUGGESTIONS_SQL = f"""
WITH p AS (SELECT artist_id, n_listeners FROM ({music.ARTIST_POPULARITY_SQL})),
n AS (SELECT DISTINCT artist_id, lower(name) AS name, length(name) AS size, coalesce(n_listeners, 0) AS known
      FROM ({music.ARTIST_NAMES_SQL}) LEFT JOIN p USING (artist_id)
      WHERE name <> '' AND artist_id NOT IN (SELECT alias_id FROM ({music.ARTIST_ALIASES_SQL}))),
m AS (SELECT a.artist_id AS alias_id, b.artist_id AS canonical_id, b.known AS n_listeners,
             CASE WHEN a.name = b.name THEN 0
                  WHEN least(a.size, b.size) < 8 OR levenshtein(a.name, b.name) > 4 THEN NULL
                  WHEN a.size = b.size AND len(list_filter(range(1, a.size + 1), lambda i: a.name[i] <> b.name[i])) = 1 THEN 1
                  WHEN a.size = b.size + 1 AND list_contains(list_transform(range(1, a.size + 1), lambda i: left(a.name, i - 1) || substr(a.name, i + 1)), b.name) THEN 1
                  WHEN b.size = a.size + 1 AND list_contains(list_transform(range(1, b.size + 1), lambda i: left(b.name, i - 1) || substr(b.name, i + 1)), a.name) THEN 1
             END AS distance
      FROM n a JOIN n b ON a.artist_id <> b.artist_id AND abs(a.size - b.size) <= 1
                       AND (b.known > a.known OR (b.known = a.known AND b.artist_id < a.artist_id)))
SELECT alias_id, canonical_id, CAST(distance AS INTEGER) AS distance, n_listeners FROM m WHERE distance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY alias_id ORDER BY n_listeners DESC, canonical_id, distance) = 1
"""
