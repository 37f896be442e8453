"""Laws of the model queries and whole jobs on the smallest tables."""

import math
import os

import pytest

from tessera.plans import network, network_models, spam, visits
from tessera.sources.text import read_whole_files
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def data():
    return sf_dir("sf0.001")


def _best(rows, score, largest):
    """The one row marked best, which must have the best score."""
    best = [r for r in rows if r.best]
    known = [r[score] for r in rows if r[score] is not None]
    assert len(best) == 1 and best[0][score] == (max(known) if largest else min(known))
    return best[0]


def test_connection_features(spark, data, tmp_path):
    n = network.indexed_frame(spark, data).count()
    matrix = network_models.connection_confusion_matrix(spark, data).collect()
    assert sum(r.n for r in matrix) == n and all(0 <= r.precision_pred <= 1 and 0 <= r.recall_actual <= 1 for r in matrix)
    gains = network_models.connection_feature_gain(spark, data).orderBy("gain_rank").collect()
    assert [r.gain_rank for r in gains] == list(range(1, 39))
    chosen = network_models.network_feature_selection_job(spark, data, str(tmp_path)).collect()
    assert {r.feature for r in chosen if r.selected} == {r.feature for r in gains[:10]}
    folds = spark.read.parquet(f"{tmp_path}/connection_fold_accuracy").where("fold = 0").first()
    assert math.isclose(chosen[0].full_avg_accuracy, folds.accuracy, rel_tol=1e-9)
    alone = network_models.connection_feature_selection(spark, data).collect()
    assert {(r.feature, r.selected) for r in alone} == {(r.feature, r.selected) for r in chosen}


def test_spot_sets(spark, data, tmp_path):
    lines = [set(r["items"]) for r in visits.transactions(spark, data).collect()]
    bars = visits.visit_count_histogram(spark, data).collect()
    assert sum(r.n_lines for r in bars) == len(lines)
    sets = {tuple(r["items"]): r.freq for r in visits.frequent_spot_sets(spark, data, 0.05).collect()}
    assert sets and all(n == sum(set(s) <= line for line in lines) for s, n in sets.items())
    lift = visits.spot_itemset_job(spark, data, str(tmp_path), 0.05).orderBy("lift_rank").collect()
    assert {tuple(r["items"]) for r in lift} == {s for s in sets if len(s) > 1}
    for r in lift:
        alone = math.prod(sets[(item,)] / len(lines) for item in r["items"])
        assert math.isclose(r.lift, r.freq / len(lines) / alone, rel_tol=1e-9)
    assert [tuple(r) for r in visits.spot_set_lift(spark, data, 0.05).orderBy("lift_rank").collect()] == [tuple(r) for r in lift]


def test_spam_job_and_new_mail(spark, data, tmp_path):
    rows = spam.spam_filter_job(spark, data, str(tmp_path)).collect()
    assert len(rows) == 16 and _best(rows, "avg_auc", True)
    # Made-up mail in a folder of plain files.
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "one.txt").write_bytes(b"win a prize\r\nnow")
    (inbox / "two.txt").write_bytes("café\n\n".encode())
    (inbox / "no text é%20.txt").write_bytes(b"")
    files = read_whole_files(spark, str(inbox))
    assert {os.path.basename(r.path): r.text for r in files.collect()} == {"one.txt": "win a prize\r\nnow", "two.txt": "café\n\n", "no text é%20.txt": ""}
    scored = spam.score_mail(files, f"{tmp_path}/spam_pipeline").collect()
    assert len(scored) == 3 and all(0 <= r.p_spam <= 1 and r.prediction in (0.0, 1.0) for r in scored)
    # The table's own mail, written as files: the saved pipeline scores it as it did before it was saved.
    job = lambda folder=None: {r.path: tuple(r) for r in spam.mail_folder_scoring_job(
        spark, data, f"{tmp_path}/scored", folder, f"{tmp_path}/spam_pipeline").collect()}
    before = {r.path: (r.path, r.n_chars, r.p_spam, r.prediction) for r in spark.read.parquet(f"{tmp_path}/scored_mail").collect()}
    mails = {r.path: r.text for r in spark.read.parquet(f"{data}/mail_files.parquet").collect()}
    found = job()
    assert found == before == job() and {p: r[1] for p, r in found.items()} == {p: len(t) for p, t in mails.items()}
    assert len(job(str(inbox))) == 3 and not (tmp_path / "scored" / "spam_pipeline").exists()


def test_spam_tree_curve(spark, data):
    points = sorted((r.fpr, r.tpr) for r in spam.mail_spam_tree(spark, data).collect())
    assert points[0] == (0.0, 0.0) and points[-1] == (1.0, 1.0)
    assert [t for _, t in points] == sorted(t for _, t in points)


def test_word_vectors(spark, data01):
    rows = spam.mail_word_synonyms(spark, data01).collect()
    assert len(rows) == 10 and all(r.word != r["query"] and -1.001 <= r.similarity <= 1.001 for r in rows)
