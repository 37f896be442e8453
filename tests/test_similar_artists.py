from itertools import combinations

from tessera.plans import similar_artists
from tests.conftest import assert_same_rows


def test_matches_sql(spark, data01, odd, tmp_path):
    for d in (data01, odd):
        assert_same_rows(similar_artists.similar_artists_job(spark, d, str(tmp_path)), similar_artists.SIMILAR_ARTISTS_SQL, d)


def test_slices_change_nothing(spark):
    heard = {(u, a) for u in range(12) for a in range(40) if (u * a + a) % (u + 2) < 2}
    df = spark.createDataFrame(sorted(heard), "user_id BIGINT, artist_id BIGINT")
    listeners = {a: {u for u, b in heard if b == a} for a in range(40)}
    want = {(a, b, len(listeners[a] & listeners[b])) for a, b in combinations(range(40), 2) if len(listeners[a] & listeners[b]) >= 3}
    for size in (3, 1000):
        rows = similar_artists.common_listeners(df, 3, size).select("a.artist_id", "b.artist_id", "common").collect()
        assert len(rows) == len(want) and set(map(tuple, rows)) == want
