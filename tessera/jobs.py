"""Command-line entry point for the whole jobs.

    python -m tessera.jobs JOB --data DIR --out DIR [--seed N] [--user ID] [--mail DIR] [--pipeline DIR]

Each job reads its sources from ``--data`` and writes its tables, models and
quarantined rows under ``--out``; rerunning with the same arguments replaces
earlier outputs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tessera.operators.io import path_exists
from tessera.sources.tables import table_path


class UsageError(ValueError):
    """A job was started without a usable input or output location."""


def require_input(spark: SparkSession, data_dir: str | None, tables: list[str]) -> None:
    """Stop with a usage error unless every named source table exists under ``data_dir``."""
    if not data_dir:
        raise UsageError("an input location is required")
    for t in tables:
        if not path_exists(spark, table_path(data_dir, t)):
            raise UsageError(f"input table {t} not found under {data_dir}")


def _jobs():
    from tessera.plans import (alias_suggestions, anomalies, cover_models, housing, incidents, movies, network_models,
                               new_listeners, rating_merge, recommend, severity, similar_artists, spam, spot_recommendations,
                               spot_routes, states, suggestion_backtest, visits)
    from tessera.streaming import connection_alerts
    return {
        "music_rating_model": recommend.music_rating_model_job,
        "music_implicit_recommender": recommend.music_implicit_recommender_job,
        "movie_recommender": movies.movie_recommender_job,
        "cover_classifier": cover_models.cover_classifier_job,
        "cover_forest_stacking": cover_models.cover_forest_stacking_job,
        "spam_filter": spam.spam_filter_job,
        "network_feature_selection": network_models.network_feature_selection_job,
        "spot_itemset": visits.spot_itemset_job,
        "incident_profile": incidents.incident_profile_job,
        "incident_severity": severity.incident_severity_job,
        "movie_suggestion": movies.movie_suggestion_job,
        "rating_delivery_merge": rating_merge.rating_delivery_merge_job,
        "spot_recommendation": spot_recommendations.spot_recommendation_job,
        "connection_anomaly": anomalies.connection_anomaly_job,
        "housing_feature_selection": housing.housing_feature_selection_job,
        "mail_folder_scoring": spam.mail_folder_scoring_job,
        "state_correlation": states.state_correlation_job,
        "similar_artists": similar_artists.similar_artists_job,
        "spot_route": spot_routes.spot_route_job,
        "artist_alias_suggestion": alias_suggestions.artist_alias_suggestion_job,
        "new_listener_suggestion": new_listeners.new_listener_suggestion_job,
        "movie_suggestion_backtest": suggestion_backtest.movie_suggestion_backtest_job,
        "connection_stream_alert": connection_alerts.connection_stream_alert_job,
    }


# Source tables each job reads.
JOB_TABLES = {
    "music_rating_model": ["user_plays", "artist_alias_lines"],
    "music_implicit_recommender": ["user_plays", "artist_alias_lines", "artist_name_lines"],
    "movie_recommender": ["movie_ratings"],
    "cover_classifier": ["cover_lines"],
    "cover_forest_stacking": ["cover_lines"],
    "spam_filter": ["mail_files"],
    "network_feature_selection": ["connection_lines"],
    "spot_itemset": ["visit_lines"],
    "incident_profile": ["incidents", "severity_types", "event_types", "log_features"],
    "incident_severity": ["incidents", "severity_types", "event_types", "log_features"],
    "movie_suggestion": ["movie_ratings"],
    "rating_delivery_merge": ["movie_ratings"],
    "spot_recommendation": ["visit_lines"],
    "connection_anomaly": ["connection_lines"],
    "housing_feature_selection": ["housing_lines"],
    "mail_folder_scoring": ["mail_files"],
    "state_correlation": ["state_stat_lines"],
    "similar_artists": ["user_plays", "artist_alias_lines"],
    "spot_route": ["visit_lines"],
    "artist_alias_suggestion": ["artist_name_lines", "artist_alias_lines", "user_plays"],
    "new_listener_suggestion": ["user_plays", "artist_alias_lines"],
    "movie_suggestion_backtest": ["movie_ratings"],
    "connection_stream_alert": ["connection_lines"],
}


def main(argv: list[str] | None = None) -> int:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="tessera.jobs", description="Run one analytics job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="folder for the job's outputs")
    parser.add_argument("--seed", type=int, default=42)
    parser.add_argument("--user", type=int, default=None, help="personal user (movie job)")
    parser.add_argument("--mail", default=None, help="folder of new mail files (mail folder job)")
    parser.add_argument("--pipeline", default=None, help="folder of a saved spam filter (mail folder job)")
    args = parser.parse_args(argv)
    from tessera.session import build_session
    spark = build_session()
    try:
        require_input(spark, args.data, JOB_TABLES[args.job])
    except UsageError as err:
        print(f"tessera.jobs: {err}", file=sys.stderr)
        return 2
    kwargs = {"out_dir": args.out}
    takes = inspect.signature(jobs[args.job]).parameters
    given = {"seed": args.seed, "user_id": args.user, "mail_folder": args.mail, "pipeline": args.pipeline}
    kwargs |= {name: value for name, value in given.items() if name in takes}
    jobs[args.job](spark, args.data, **kwargs).show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
