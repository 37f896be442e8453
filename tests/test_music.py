import pytest

from tessera.plans import music
from tests.conftest import assert_same_rows

CASES = [
    (music.ingest_artist_aliases, music.ARTIST_ALIASES_SQL),
    (music.ingest_artist_names, music.ARTIST_NAMES_SQL),
    (music.canonical_plays, music.CANONICAL_PLAYS_SQL),
    (music.user_artist_totals, music.USER_ARTIST_TOTALS_SQL),
    (music.play_column_profile, music.PLAY_COLUMN_PROFILE_SQL),
    (music.plays_per_user_stats, music.PLAYS_PER_USER_STATS_SQL),
    (music.artist_popularity, music.ARTIST_POPULARITY_SQL),
    (music.user_history_named, music.USER_HISTORY_NAMED_SQL),
    (music.artist_name_page, music.ARTIST_NAME_PAGE_SQL),
    (music.raw_line_field_profile, music.RAW_LINE_FIELD_PROFILE_SQL),
    (music.popularity_mean_user_auc, music.POPULARITY_MEAN_USER_AUC_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data01, odd, query, sql):
    for d in (data01, odd):
        assert_same_rows(query(spark, d), sql, d)


GROUPED = [(music.user_artist_totals, music.USER_ARTIST_TOTALS_SQL), (music.plays_per_user_stats, music.PLAYS_PER_USER_STATS_SQL),
           (music.popularity_mean_user_auc, music.POPULARITY_MEAN_USER_AUC_SQL)]


@pytest.mark.parametrize("query,sql", GROUPED, ids=[c[0].__name__ for c in GROUPED])
def test_large_tables_are_grouped_in_more_tasks(spark, data01, odd, monkeypatch, query, sql):
    for d in (data01, odd):
        rows = spark.read.parquet(f"{d}/user_plays.parquet").count()
        monkeypatch.setattr(music, "ROWS_PER_TASK", max(1, rows // 20))
        assert_same_rows(query(spark, d), sql, d)
        assert music.user_artist_totals(spark, d).rdd.getNumPartitions() >= min(rows, 20)
