from tessera.plans import alias_suggestions, music
from tests.conftest import assert_same_rows


def test_matches_sql(spark, data01, odd, tmp_path):
    for d in (data01, odd):
        found = alias_suggestions.artist_alias_suggestion_job(spark, d, str(tmp_path))
        assert_same_rows(found, alias_suggestions.ALIAS_SUGGESTIONS_SQL, d)
        read_back = music.ingest_artist_aliases(spark, f"{tmp_path}/suggested", f"{tmp_path}/again")
        assert sorted(read_back.collect()) == sorted(found.select("alias_id", "canonical_id").collect())


def test_one_character_apart(spark):
    # Made-up names.
    names = [(1, "Bjørk Quartet", 50), (2, "bjork quartet", 9), (3, "Bjørk Quartets", 7), (4, "Bjørk uQartet", 3), (5, "Abba", 8),
             (6, "Abbe", 2), (7, "ABBA", 8), (8, "", 1), (9, "", 0), (2, "Abba", 9), (10, "abcdefg", 4), (11, "abcdefgh", 3),
             (12, "xabcdefgh", 2)]
    df = spark.createDataFrame(names, "artist_id BIGINT, name STRING, n_listeners BIGINT")
    assert sorted(map(tuple, alias_suggestions.better_known_namesakes(df).collect())) == [
        (2, 1, 1, 50), (3, 1, 1, 50), (5, 2, 0, 9), (7, 2, 0, 9), (12, 11, 1, 3)]
