"""Queries that run the models on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.models import forecasts, recommendations, styles
from pitchledger.sources.tables import read_table, read_tables


def price_change_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a player's price rises or falls by the next snapshot, for the last 11 days."""
    return forecasts.price_change_chances(
        read_table(spark, data_dir, "player_snapshots")
    )


def ownership_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each player's next ownership change, for the last 11 days."""
    return forecasts.ownership_forecast(read_table(spark, data_dir, "player_snapshots"))


def next_gameweek_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's points one gameweek ahead, for the last two gameweeks."""
    return forecasts.forecast_points(
        *read_tables(spark, data_dir, "player_snapshots", "gameweek_snapshots")
    )


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regular players into six clusters by per-90 stats, to find like-for-like alternatives."""
    return styles.cluster_player_styles(read_table(spark, data_dir, "player_snapshots"))


def transfer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new players for each entry, holding out the last two gameweeks from training."""
    picks = read_table(spark, data_dir, "pick_snapshots")
    return recommendations.recommend(recommendations.exclude_last_two_gameweeks(picks))
