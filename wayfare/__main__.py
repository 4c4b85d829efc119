"""Command line: run one job over a folder of raw tables.

    python -m wayfare user_features /data/raw --master 'local[8]' --show 5
    spark-submit --py-files wayfare.zip -m wayfare end_to_end_run s3a://bucket/raw

The shared folder for written tables is the session's
``spark.checkpoint.dir`` (pass ``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse
import logging

from wayfare.plans import feature_jobs, ingest_jobs, model_jobs, pipeline, report_jobs, stream_jobs, table_jobs
from wayfare.session import build_session

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (ingest_jobs, ["ingest_actions", "ingest_order_history", "ingest_comments", "ingest_profiles",
                       "ingest_future_orders", "constraint_violations"]),
        (feature_jobs, ["build_user_base", "build_order_detail", "build_action_detail", "province_codes",
                        "encode_profiles", "user_features", "user_features_test", "user_features_wide",
                        "user_features_as_of", "order_training_set", "custom_sql_features",
                        "order_stats_by_user",
                        "action_stats_by_user", "action_type_counts", "user_sessions", "recency_stats_by_type",
                        "orphan_comments", "comment_user_mismatch", "actions_without_profile",
                        "users_without_label", "format_action_times", "clean_comment_text"]),
        (table_jobs, ["sink_if_absent", "append_actions", "replace_table_staged", "jdbc_roundtrip"]),
        (model_jobs, ["holdout_split", "approx_holdout_split", "train_and_evaluate", "train_and_evaluate_wide",
                      "backtest_by_time", "cross_validate_trees", "feature_importance", "feature_drift",
                      "score_test_users", "feature_auc", "approx_feature_auc"]),
        (report_jobs, ["booking_funnel", "crawler_accounts", "destination_report", "score_lift"]),
        (pipeline, ["end_to_end_run"]),
        (stream_jobs, ["stream_ingest_actions", "stream_user_action_stats", "stream_daily_action_counts",
                       "stream_feature_upsert", "stream_order_stats"]),
    )
    for name in names
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wayfare", description="Run one wayfare job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder holding the raw tables")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--jdbc-url", default=None, help="database for jdbc_roundtrip")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, "wayfare", conf)
    if args.job == "jdbc_roundtrip":
        if not args.jdbc_url:
            parser.error("jdbc_roundtrip needs --jdbc-url")
        result = table_jobs.jdbc_roundtrip(spark, args.source_dir, args.jdbc_url)
    else:
        result = JOBS[args.job](spark, args.source_dir)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
