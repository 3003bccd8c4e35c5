"""The full refresh after new data: catalogue, model and profiles as one release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recengine.plans import content, model, profiles
from recengine.plans.outputs import current_root, output_root, publish_together
from recengine.sources import schemas, sinks


def full_refresh(spark: SparkSession, data_dir: str, out_root: str | None = None,
                 rmse_gate: float = model.RMSE_GATE) -> DataFrame:
    """Export the enriched catalogue, the trained model's lists and metrics, and the
    profiles built on them, then publish all of them together.

    Every run writes to a folder of its own, which readers see only after the last
    export: ``current_root`` names it. If an export fails, or held-out RMSE exceeds
    ``rmse_gate``, the job fails and readers keep the release before. Returns the
    profiles as published.
    """
    root = output_root(spark, out_root, data_dir)
    run = f"{root}/refresh/{sinks.new_version()}"
    content.movie_features_export(spark, data_dir, out_root=run)
    model.als_train_export(spark, data_dir, rmse_gate, out_root=run)
    recs = sinks.read_latest(spark, run, "recommendations", schemas.SERVED_RECS_SCHEMA)
    profiles.user_profiles_export(spark, data_dir, run, recs)
    publish_together(spark, root, run)
    return profiles.read_profiles(spark, current_root(spark, root))
