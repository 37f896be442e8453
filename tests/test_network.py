import math

import pytest

from tessera.plans import network
from tests.conftest import assert_same_rows

CASES = [
    (network.parse_connection_lines, network.PARSE_CONNECTION_LINES_SQL),
    (network.connection_label_counts, network.CONNECTION_LABEL_COUNTS_SQL),
    (network.connection_label_index, network.CONNECTION_LABEL_INDEX_SQL),
    (network.connection_corr_matrix, network.CONNECTION_CORR_MATRIX_SQL),
    (network.connection_column_stats, network.CONNECTION_COLUMN_STATS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data01, odd, query, sql):
    for d in (data01, odd):
        assert_same_rows(query(spark, d), sql, d, rel=1e-6)


def test_pairs_ranked(spark, data01):
    rows = network.connection_corr_pairs_ranked(spark, data01).orderBy("pair_rank").collect()
    assert len(rows) == 38 * 37 // 2
    assert [r.pair_rank for r in rows] == list(range(1, len(rows) + 1))
    finite = [abs(r.r) for r in rows if not math.isnan(r.r)]
    assert finite == sorted(finite, reverse=True)
    seen_nan = False
    for r in rows:
        if math.isnan(r.r):
            seen_nan = True
            assert r.label == "NaN"
        else:
            assert not seen_nan
            assert r.label == f"{r.r:+.3f}"
