import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.chi2 import chi2_sf
from tessera.plans import incidents, mail, visits
from tests.conftest import assert_same_rows

CASES = [
    (visits.parse_visit_baskets, visits.PARSE_VISIT_BASKETS_SQL),
    (incidents.incident_cardinality_profile, incidents.INCIDENT_CARDINALITY_PROFILE_SQL),
    (incidents.incident_type_counts, incidents.INCIDENT_TYPE_COUNTS_SQL),
    (incidents.incident_star_join, incidents.INCIDENT_STAR_JOIN_SQL),
    (mail.ingest_mail_files, mail.INGEST_MAIL_FILES_SQL),
    (mail.clean_mail_html, mail.CLEAN_MAIL_HTML_SQL),
    (mail.mail_term_counts, mail.MAIL_TERM_COUNTS_SQL),
    (mail.mail_tfidf, mail.MAIL_TFIDF_SQL),
    (mail.mail_length_binary_confusion, mail.MAIL_LENGTH_BINARY_CONFUSION_SQL),
    (mail.mail_length_auc, mail.MAIL_LENGTH_AUC_SQL),
    (mail.mail_length_roc_points, mail.MAIL_LENGTH_ROC_POINTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data01, odd, query, sql):
    for d in (data01, odd):
        assert_same_rows(query(spark, d), sql, d)


def test_frequent_sets_brute_force(spark):
    from itertools import combinations

    from tessera.plans.visits import frequent_sets
    # Small made-up baskets, one of them empty.
    tx = [["a", "b", "c"], ["a", "b"], ["b", "c"], [], ["a", "c", "d"], ["a", "b", "c"]]
    df = spark.createDataFrame([(t,) for t in tx], "items ARRAY<STRING>")
    got = {tuple(r.items): r.freq for r in frequent_sets(df, 0.3).collect()}
    need = math.ceil(0.3 * len(tx))
    want = {}
    for size in range(1, 4):
        for combo in combinations("abcd", size):
            f = sum(1 for t in tx if set(combo) <= set(t))
            if f >= need:
                want[combo] = f
    assert got == want


def test_lift(spark):
    from tessera.plans.visits import set_lift
    sets = spark.createDataFrame([(["a"], 4), (["b"], 5), (["a", "b"], 3), (["a", "c"], 2)],
                                 "items ARRAY<STRING>, freq BIGINT")
    rows = {tuple(r.items): r for r in set_lift(sets, 10).collect()}
    assert math.isclose(rows[("a", "b")].lift, 0.3 / (0.4 * 0.5))
    # 'c' has no single-item row: its probability counts as 1.0.
    assert math.isclose(rows[("a", "c")].lift, 0.2 / 0.4)
    assert rows[("a", "b")].lift_rank == 1 and rows[("a", "c")].lift_rank == 2


def test_incident_chi2(spark, data01):
    r = incidents.incident_chi2_independence(spark, data01).first()
    assert r.dof >= 1 and r.statistic >= 0
    assert math.isclose(r.p_value, chi2_sf(r.statistic, r.dof), rel_tol=1e-12)


def test_chi2_independence_golden(spark):
    from tessera.operators.stats import chi2_independence
    # 2 x 4 table of seat-belt use by injury: statistic 59.22397368209237, dof 3.
    table = [[12813, 647, 359, 42], [65963, 4000, 2642, 303]]
    rows = [(r, c) for r, line in enumerate(table) for c, k in enumerate(line) for _ in range(k)]
    out = chi2_independence(spark.createDataFrame(rows, "r INT, c INT"), "r", "c").first()
    assert out.dof == 3
    assert math.isclose(out.statistic, 59.22397368209237, rel_tol=1e-9)
    assert math.isclose(out.p_value, 8.610889778992714e-13, rel_tol=1e-4)


def test_hashed_tf_laws(spark, data01):
    tf = mail.mail_hashed_tf(spark, data01, width=64)
    for r in tf.collect():
        assert len(r.counts) == 64 and sum(r.counts) == r.n_terms


def test_bernoulli_disjoint(spark, data01):
    s = mail.mail_bernoulli_sample(spark, data01)
    assert s.groupBy("path").count().where("count > 1").count() == 0
    assert set(r.sample_name for r in s.select("sample_name").distinct().collect()) <= {"train", "test"}
