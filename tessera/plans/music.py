"""Music listening: alias and name ingestion, canonical plays, profiles,
popularity and the ranking evaluation of recommenders.

Play rows name artists by id; some ids are misspellings that the alias
lines map to a canonical id.  Every query that works on plays resolves
aliases with one lookup step (chains are resolved only by
``alias_chain_closure``).  The alias map is a join side whose size Spark
measures at run time: small maps are broadcast, large ones sort-merge
joined, with skew splitting for a hot artist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import (INTEGER_PATTERN, drop_trailing_empty_fields, int64,
                                       strip_control)
from tessera.operators.io import quarantine, result_path, write_and_reload
from tessera.operators.ranking import running_totals, with_rank, with_row_number
from tessera.operators.sampling import split_parts, with_uniform
from tessera.operators.stats import numeric_profile
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

# ---------------------------------------------------------------------------
# Alias lines: "bad_id<TAB>good_id"
# ---------------------------------------------------------------------------


def parse_alias_lines(lines: DataFrame) -> DataFrame:
    """Annotate raw alias lines with alias_id, canonical_id and a rejection reason (null if valid)."""
    fields = F.split(drop_trailing_empty_fields(F.col("line"), "\t"), "\t", -1)
    a, c = fields.getItem(0), fields.getItem(1)
    reason = (F.when(F.size(fields) != 2, F.lit("field_count"))
              .when((a == "") | (c == ""), F.lit("empty_field"))
              .when(~a.rlike(INTEGER_PATTERN) | ~c.rlike(INTEGER_PATTERN), F.lit("not_integer"))
              .when(int64(a).isNull() | int64(c).isNull(), F.lit("out_of_range")))
    return lines.select("line", F.when(reason.isNull(), int64(a)).alias("alias_id"),
                        F.when(reason.isNull(), int64(c)).alias("canonical_id"), reason.alias("reason"))


def alias_map(parsed: DataFrame) -> DataFrame:
    """One row per alias id: the smallest canonical id its valid lines name, self-maps dropped."""
    return (parsed.where(F.col("reason").isNull() & (F.col("alias_id") != F.col("canonical_id")))
            .groupBy("alias_id").agg(F.min("canonical_id").alias("canonical_id")))


def alias_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return alias_map(parse_alias_lines(read_table(spark, data_dir, "artist_alias_lines")))


def ingest_artist_aliases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate alias lines into the alias table; rejected lines are kept with a reason."""
    parsed = parse_alias_lines(read_table(spark, data_dir, "artist_alias_lines"))
    quarantine(parsed.where(F.col("reason").isNotNull()).select("line", "reason"), spark,
               "artist_alias_lines", out_dir)
    return write_and_reload(alias_map(parsed), result_path(spark, out_dir, "artist_aliases"))


ARTIST_ALIASES_SQL = r"""
WITH f AS (
  SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM artist_alias_lines
), v AS (
  SELECT TRY_CAST(p[1] AS BIGINT) AS a, TRY_CAST(p[2] AS BIGINT) AS c FROM f
  WHERE len(p) = 2 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND regexp_full_match(p[2], '[+-]?[0-9]+')
)
SELECT a AS alias_id, min(c) AS canonical_id FROM v
WHERE a IS NOT NULL AND c IS NOT NULL AND a <> c GROUP BY a
"""

# ---------------------------------------------------------------------------
# Name lines: "artist_id<TAB>name"
# ---------------------------------------------------------------------------


def parse_name_lines(lines: DataFrame) -> DataFrame:
    """Annotate raw name lines with artist_id, name and a rejection reason (null if valid)."""
    line = F.col("line")
    tab = F.instr(line, "\t")
    head = F.substring_index(line, "\t", 1)
    name = strip_control(line.substr(tab + 1, F.length(line)))
    reason = (F.when(tab == 0, F.lit("no_tab"))
              .when(~head.rlike(INTEGER_PATTERN), F.lit("bad_id"))
              .when(int64(head).isNull(), F.lit("out_of_range")))
    return lines.select("line", F.when(reason.isNull(), int64(head)).alias("artist_id"),
                        F.when(reason.isNull(), name).alias("name"), reason.alias("reason"))


def name_map(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("artist_id", "name").distinct()


def names_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_map(parse_name_lines(read_table(spark, data_dir, "artist_name_lines")))


def ingest_artist_names(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate name lines into distinct (artist_id, name) pairs; rejected lines kept with a reason."""
    parsed = parse_name_lines(read_table(spark, data_dir, "artist_name_lines"))
    quarantine(parsed.where(F.col("reason").isNotNull()).select("line", "reason"), spark,
               "artist_name_lines", out_dir)
    return write_and_reload(name_map(parsed), result_path(spark, out_dir, "artist_names"))


ARTIST_NAMES_SQL = r"""
WITH s AS (
  SELECT line, instr(line, chr(9)) AS t FROM artist_name_lines
), h AS (
  SELECT substr(line, 1, t - 1) AS head, substr(line, t + 1) AS rest FROM s WHERE t > 0
)
SELECT DISTINCT TRY_CAST(head AS BIGINT) AS artist_id,
       regexp_replace(rest, '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS name
FROM h WHERE regexp_full_match(head, '[+-]?[0-9]+') AND TRY_CAST(head AS BIGINT) IS NOT NULL
"""

# ---------------------------------------------------------------------------
# Plays
# ---------------------------------------------------------------------------


def resolve_artists(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace alias artist ids by their canonical id (one lookup step); other columns kept."""
    other = [c for c in plays.columns if c != "artist_id"]
    joined = plays.join(aliases.withColumnRenamed("alias_id", "artist_id"), "artist_id", "left")
    return joined.select(*other, F.coalesce("canonical_id", "artist_id").alias("artist_id"))


ROWS_PER_TASK = 1_000_000


def spread_pairs(plays: DataFrame, rows: int, by: Sequence[str] = ("user_id", "artist_id")) -> DataFrame:
    """``plays`` dealt by listener and artist, so that a task that groups or joins them holds about a million of the ``rows``.

    The number of tasks grows with the table.  A table that fits one task stays as it is.
    """
    if rows <= ROWS_PER_TASK:
        return plays
    width = int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return plays.repartition(max(width, -(-rows // ROWS_PER_TASK)), *by)


def canonical_plays_frame(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Plays with a play count, artist ids made canonical, rating as double.

    With ``seed`` each raw row also carries a uniform draw ``_u`` taken at
    the scan, for reproducible random splits downstream.
    """
    plays = read_table(spark, data_dir, "user_plays").where(F.col("play_count").isNotNull())
    if seed is not None:
        plays = with_uniform(plays, seed)
    resolved = resolve_artists(plays, alias_frame(spark, data_dir))
    extra = ["_u"] if seed is not None else []
    return resolved.select("user_id", "artist_id", F.col("play_count").cast("double").alias("rating"), *extra)


def canonical_plays(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Play rows with canonical artist ids: the rating input of the recommenders (written as a table)."""
    return write_and_reload(canonical_plays_frame(spark, data_dir),
                            result_path(spark, out_dir, "canonical_plays"))


CANONICAL_PLAYS_SQL = f"""
WITH aliases AS ({ARTIST_ALIASES_SQL})
SELECT p.user_id, coalesce(a.canonical_id, p.artist_id) AS artist_id, CAST(p.play_count AS DOUBLE) AS rating
FROM user_plays p LEFT JOIN aliases a ON p.artist_id = a.alias_id
WHERE p.play_count IS NOT NULL
"""


def user_artist_totals_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = read_table(spark, data_dir, "user_plays")
    known = plays.where(F.col("play_count").isNotNull()).withColumn("played_id", F.col("artist_id"))
    # Repeated rows are told by the id as played; one deal of the rows serves both groupings.
    resolved = spread_pairs(resolve_artists(known, alias_frame(spark, data_dir)), plays.count())
    return (resolved.distinct().groupBy("user_id", "artist_id")
            .agg(F.sum("play_count").alias("plays"), F.count(F.lit(1)).alias("n_rows")))


def user_artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays per listener and canonical artist, exact repeated rows counted once."""
    return user_artist_totals_frame(spark, data_dir)


USER_ARTIST_TOTALS_SQL = f"""
WITH aliases AS ({ARTIST_ALIASES_SQL}),
d AS (SELECT DISTINCT user_id, artist_id, play_count FROM user_plays WHERE play_count IS NOT NULL)
SELECT d.user_id, coalesce(a.canonical_id, d.artist_id) AS artist_id,
       CAST(sum(d.play_count) AS BIGINT) AS plays, CAST(count(*) AS BIGINT) AS n_rows
FROM d LEFT JOIN aliases a ON d.artist_id = a.alias_id
GROUP BY 1, 2
"""


def play_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, missing values and moments of each user_plays column."""
    plays = read_table(spark, data_dir, "user_plays")
    return numeric_profile(plays, ["user_id", "artist_id", "play_count"])


PLAY_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, count(*) - count({c}) AS n_missing,
       avg(CAST({c} AS DOUBLE)) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp(CAST({c} AS DOUBLE)) END AS stddev,
       CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM user_plays"""
    for c in ("user_id", "artist_id", "play_count"))


def plays_per_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution over listeners of play rows and distinct canonical artists."""
    plays = spread_pairs(canonical_plays_frame(spark, data_dir), read_table(spark, data_dir, "user_plays").count())
    pairs = plays.groupBy("user_id", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    per_user = pairs.groupBy("user_id").agg(F.sum("n").alias("rows"), F.count("artist_id").alias("distinct_artists"))
    aggs = []
    for m in ("rows", "distinct_artists"):
        x = F.col(m).cast("double")
        aggs += [F.avg(x).alias(f"{m}_mean"), F.stddev_pop(x).alias(f"{m}_sd"),
                 F.min(x).alias(f"{m}_min"), F.max(x).alias(f"{m}_max")]
    row = per_user.agg(F.count(F.lit(1)).alias("n_users"), *aggs)
    entries = [F.struct(F.lit(m).alias("measure"), F.col("n_users"), F.col(f"{m}_mean").alias("mean"),
                        F.col(f"{m}_sd").alias("stddev"), F.col(f"{m}_min").alias("min"),
                        F.col(f"{m}_max").alias("max")) for m in ("rows", "distinct_artists")]
    return row.select(F.inline(F.array(*entries)))


PLAYS_PER_USER_STATS_SQL = f"""
WITH p AS ({CANONICAL_PLAYS_SQL}),
u AS (SELECT user_id, count(*) AS r, count(DISTINCT artist_id) AS a FROM p GROUP BY user_id)
SELECT 'rows' AS measure, count(*) AS n_users, avg(r) AS mean, stddev_pop(r) AS stddev,
       CAST(min(r) AS DOUBLE) AS min, CAST(max(r) AS DOUBLE) AS max FROM u
UNION ALL
SELECT 'distinct_artists', count(*), avg(a), stddev_pop(a), CAST(min(a) AS DOUBLE), CAST(max(a) AS DOUBLE) FROM u
"""


def artist_popularity_frame(plays: DataFrame) -> DataFrame:
    pop = plays.groupBy("artist_id").agg(F.sum("rating").alias("total_plays"),
                                         F.count_distinct("user_id").alias("n_listeners"))
    return with_rank(pop, "total_plays", descending=True, name="popularity_rank")


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays and listeners per canonical artist, ranked; a scorer usable for any listener."""
    return artist_popularity_frame(canonical_plays_frame(spark, data_dir)).select(
        "artist_id", "total_plays", "n_listeners", "popularity_rank")


ARTIST_POPULARITY_SQL = f"""
WITH p AS ({CANONICAL_PLAYS_SQL}),
a AS (SELECT artist_id, sum(rating) AS total_plays, count(DISTINCT user_id) AS n_listeners FROM p GROUP BY 1)
SELECT artist_id, total_plays, n_listeners,
       CAST(rank() OVER (ORDER BY total_plays DESC) AS INTEGER) AS popularity_rank FROM a
"""


def default_user(spark: SparkSession, data_dir: str) -> int:
    """The smallest listener id, used when a query is run without a user."""
    return read_table(spark, data_dir, "user_plays").agg(F.min("user_id")).first()[0]


def user_history_named(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """Artists one listener played, with names, most played first."""
    uid = default_user(spark, data_dir) if user_id is None else user_id
    rows = (read_table(spark, data_dir, "user_plays")
            .where((F.col("user_id") == F.lit(uid)) & F.col("play_count").isNotNull()).distinct())
    totals = (resolve_artists(rows, alias_frame(spark, data_dir))
              .groupBy("user_id", "artist_id").agg(F.sum("play_count").alias("plays")))
    named = totals.join(names_frame(spark, data_dir), "artist_id", "left")
    return (named.select("user_id", "artist_id", "name", "plays")
            .orderBy(F.col("plays").desc(), "artist_id", "name"))


USER_HISTORY_NAMED_SQL = f"""
WITH t AS ({USER_ARTIST_TOTALS_SQL}), n AS ({ARTIST_NAMES_SQL})
SELECT t.user_id, t.artist_id, n.name, t.plays FROM t LEFT JOIN n ON t.artist_id = n.artist_id
WHERE t.user_id = (SELECT min(user_id) FROM user_plays)
"""


def artist_name_page(spark: SparkSession, data_dir: str, first: int = 1, last: int = 50) -> DataFrame:
    """Rows first..last of the name lookup numbered by (artist_id, name)."""
    numbered = with_row_number(names_frame(spark, data_dir), [F.col("artist_id"), F.col("name")])
    return (numbered.where(F.col("row_no").between(first, last))
            .select("row_no", "artist_id", "name"))


ARTIST_NAME_PAGE_SQL = f"""
WITH n AS ({ARTIST_NAMES_SQL}),
r AS (SELECT row_number() OVER (ORDER BY artist_id, name) AS row_no, artist_id, name FROM n)
SELECT row_no, artist_id, name FROM r WHERE row_no BETWEEN 1 AND 50
"""


def raw_line_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per field count in each raw line table, to check formats before parsing."""
    specs = [("artist_alias_lines", "\t"), ("artist_name_lines", "\t"),
             ("cover_lines", ","), ("connection_lines", ",")]
    parts = []
    for table, sep in specs:
        line = F.col("line")
        n_fields = (F.length(line) - F.length(F.regexp_replace(line, sep, "")) + 1).cast("int")
        parts.append(read_table(spark, data_dir, table)
                     .groupBy(n_fields.alias("n_fields")).agg(F.count(F.lit(1)).alias("n_lines"))
                     .select(F.lit(table).alias("table_name"), "n_fields", "n_lines"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RAW_LINE_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(length(line) - length(replace(line, {sep}, '')) + 1 AS INTEGER) AS n_fields,
       count(*) AS n_lines FROM {t} GROUP BY 2"""
    for t, sep in (("artist_alias_lines", "chr(9)"), ("artist_name_lines", "chr(9)"),
                   ("cover_lines", "','"), ("connection_lines", "','")))


def approx_listeners_per_artist(spark: SparkSession, data_dir: str, exact_below: int = 150,
                                log_size: int = 12) -> DataFrame:
    """Approximate distinct listeners per canonical artist, exact for small artists.

    Each artist has a sketch of up to 2**``log_size`` registers (1.6 % error
    at 12); those of artists with few listeners stay small.  Artists whose
    estimate is under ``exact_below`` are recounted exactly; only their rows
    enter the distinct-pair shuffle, so the heavy artists never do.
    """
    plays = canonical_plays_frame(spark, data_dir).select("user_id", "artist_id")
    approx = cut_lineage(plays.groupBy("artist_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)).alias("approx")))
    small = approx.where(F.col("approx") < exact_below).select("artist_id")
    rows = read_table(spark, data_dir, "user_plays").count()
    exact = (spread_pairs(plays.join(small, "artist_id", "left_semi"), rows).distinct()
             .groupBy("artist_id").agg(F.count(F.lit(1)).alias("exact")))
    return (approx.join(exact, "artist_id", "left")
            .select("artist_id", F.coalesce("exact", "approx").cast("bigint").alias("approx_listeners")))


def alias_chain_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow alias chains to their final id; on a cycle the smallest id of the cycle.

    Every alias walks the map one step per round, all aliases at once (a
    join of the walkers with the map).  A walker stops at an id that is not an
    alias, or when it revisits an id, which closes a cycle.  Its path is at
    most the chain length, so no walker grows beyond its own chain.
    """
    amap = cut_lineage(alias_frame(spark, data_dir))
    walkers = amap.select("alias_id", F.array("alias_id", "canonical_id").alias("path"))
    done_parts = []
    while True:
        last = F.element_at("path", -1)
        step = walkers.join(amap.withColumnRenamed("alias_id", "_cur"), last == F.col("_cur"), "left")
        finished = step.where(F.col("_cur").isNull()).select(
            "alias_id", F.element_at("path", -1).alias("final_id"),
            (F.size("path") - 1).cast("int").alias("hops"))
        cont = step.where(F.col("_cur").isNotNull())
        closed = cont.where(F.array_contains("path", F.col("canonical_id")))
        # Cycle: the ids from the first visit of the repeated id to the end of the path.
        start = F.array_position("path", F.col("canonical_id"))
        cycle = F.slice("path", start.cast("int"), (F.size("path") - start + 1).cast("int"))
        m = F.array_min(cycle)
        pos = F.array_position("path", m) - 1
        cyc = closed.select("alias_id", m.alias("final_id"),
                            F.when(pos >= 1, pos).otherwise(F.size("path")).cast("int").alias("hops"))
        done_parts += [finished, cyc]
        walkers = cut_lineage(cont.where(~F.array_contains("path", F.col("canonical_id")))
                              .select("alias_id", F.concat("path", F.array("canonical_id")).alias("path")))
        if walkers.isEmpty():
            break
    out = done_parts[0]
    for p in done_parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Splits, negatives and the popularity baseline
# ---------------------------------------------------------------------------


def plays_split_three_way(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Canonical plays split 80/10/10 into train, validation and test, reproducibly by seed."""
    plays = canonical_plays_frame(spark, data_dir, seed=seed)
    return split_parts(plays, [0.8, 0.1, 0.1], ["train", "validation", "test"], seed).select(
        "user_id", "artist_id", "rating", "part_name")


def indexed_items(items: DataFrame, id_col: str = "artist_id") -> DataFrame:
    """Number distinct ids 0..N-1 by ascending id."""
    distinct = items.select(id_col).distinct()
    return with_row_number(distinct, [F.col(id_col)], "_row").select(
        id_col, (F.col("_row") - 1).alias("item_index"))


def negative_sample(pairs: DataFrame, items: DataFrame, rows: int, seed: int = 7) -> DataFrame:
    """Per listener as many uniform draws over items as played artists, played ones dropped.

    Each (user, artist) pair makes one draw, so a listener with p artists
    makes p draws without exploding any row; the draw is a hash of the pair
    and the seed, reproducible across runs.  ``rows`` is the number of pairs,
    or a bound on it; the draws meet their items in tasks of bounded size.
    """
    indexed = cut_lineage(indexed_items(items))
    n_items = indexed.count()
    if n_items == 0:
        return pairs.select("user_id", "artist_id").limit(0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "user_id", "artist_id"), F.lit(n_items))
    draws = pairs.select("user_id", draw.alias("item_index"))
    picked = spread_pairs(draws, rows, ["item_index"]).join(indexed, "item_index").select("user_id", "artist_id")
    return picked.join(pairs.select("user_id", "artist_id"), ["user_id", "artist_id"], "left_anti")


def negative_artist_sample(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Random artists each listener never played, about as many as they played."""
    pairs = user_artist_totals_frame(spark, data_dir)
    return negative_sample(pairs, pairs, read_table(spark, data_dir, "user_plays").count(), seed)


def mean_user_auc(positives: DataFrame, item_scores: DataFrame) -> DataFrame:
    """Mean over users of the share of (positive, negative) pairs with positive scoring higher.

    ``positives``: (user_id, artist_id) held-out pairs.  ``item_scores``:
    (artist_id, score) for every item.  Negatives of a user are all items
    that are not the user's positives; ties count 0.  With the global count
    ``below(s)`` of items scoring under s, a user's winning pairs are
    sum over positives of below(s_p) minus the ordered positive pairs
    (|P|^2 - sum over scores of c_s^2) / 2, so no pair is ever built.
    """
    counts = item_scores.groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    below = running_totals(counts, [F.col("score").asc()], {"below": F.col("n")}, inclusive=False)
    n_items = item_scores.count()
    # The count joins the items, one row each; the held-out pairs are shuffled once, by artist.
    scored = positives.join(item_scores.join(below.select("score", "below"), "score"), "artist_id")
    per_score = scored.groupBy("user_id", "score").agg(F.count(F.lit(1)).alias("c"),
                                                       F.sum("below").alias("b"))
    per_user = per_score.groupBy("user_id").agg(F.sum("c").alias("p"), F.sum("b").alias("b"),
                                               F.sum(F.col("c") * F.col("c")).alias("c2"))
    wins = F.col("b") - (F.col("p") * F.col("p") - F.col("c2")) / 2
    neg = F.lit(n_items) - F.col("p")
    users = per_user.where(neg > 0).select((wins / (F.col("p") * neg)).alias("auc"))
    return users.agg(F.avg("auc").alias("mean_auc"), F.count(F.lit(1)).alias("n_users"))


def popularity_mean_user_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-listener AUC of the popularity scorer on pairs held out by (user + artist) mod 10 = 0."""
    pairs = user_artist_totals_frame(spark, data_dir)
    held = F.pmod(F.col("user_id") + F.col("artist_id"), F.lit(10)) == 0
    pairs = cut_lineage(pairs.withColumn("held", held))
    train_scores = (pairs.where(~F.col("held")).groupBy("artist_id")
                    .agg(F.sum("plays").cast("double").alias("s")))
    items = pairs.select("artist_id").distinct()
    item_scores = (items.join(train_scores, "artist_id", "left")
                   .select("artist_id", F.coalesce("s", F.lit(0.0)).alias("score")))
    positives = pairs.where(F.col("held")).select("user_id", "artist_id")
    return mean_user_auc(positives, cut_lineage(item_scores))


POPULARITY_MEAN_USER_AUC_SQL = f"""
WITH t AS ({USER_ARTIST_TOTALS_SQL}),
pairs AS (SELECT *, ((user_id + artist_id) % 10 + 10) % 10 = 0 AS held FROM t),
items AS (SELECT DISTINCT artist_id FROM pairs),
sc AS (SELECT i.artist_id, coalesce(CAST(s.s AS DOUBLE), 0.0) AS score FROM items i
       LEFT JOIN (SELECT artist_id, sum(plays) AS s FROM pairs WHERE NOT held GROUP BY 1) s USING (artist_id)),
pos AS (SELECT p.user_id, p.artist_id, sc.score FROM pairs p JOIN sc USING (artist_id) WHERE p.held),
u AS (
  SELECT pos.user_id,
         sum((SELECT count(*) FROM sc WHERE sc.score < pos.score)) AS below,
         count(*) AS p
  FROM pos GROUP BY pos.user_id
),
ties AS (
  SELECT a.user_id, count(*) AS lower_pos FROM pos a JOIN pos b ON a.user_id = b.user_id AND b.score < a.score
  GROUP BY a.user_id
),
n AS (SELECT count(*) AS n FROM items)
SELECT avg((u.below - coalesce(t.lower_pos, 0)) / (u.p * (n.n - u.p))) AS mean_auc, count(*) AS n_users
FROM u LEFT JOIN ties t USING (user_id), n WHERE n.n - u.p > 0
"""
