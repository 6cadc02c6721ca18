"""Playing styles: clusters of regular players with similar per-90 statistics."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from pitchledger.entities import newest_players
from pitchledger.functions.market import REGULAR_PLAYER_MIN_MINUTES
from pitchledger.models.learning import MAX_ITERATIONS, assemble_features
from pitchledger.runtime import checkpoint_and_aggregate

STYLE_FEATURES = (
    "expected_goals_per_90",
    "expected_assists_per_90",
    "saves_per_90",
    "defensive_contribution_per_90",
)
# K-means has converged once every centroid moves by less than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def cluster_player_styles(
    players: DataFrame, n_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Assign a k-means `cluster` to each regular player in the latest snapshot, using standardized features."""
    regulars = (
        newest_players(players, "minutes", *STYLE_FEATURES)
        .filter(f"minutes >= {REGULAR_PLAYER_MIN_MINUTES}")
        .dropna()
    )
    moments_sql = ", ".join(
        f"array(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in STYLE_FEATURES
    )
    regulars, moments = checkpoint_and_aggregate(regulars, f"array({moments_sql})")
    if not any(stddev for _, stddev in moments):
        return regulars.selectExpr("player_id", "0L AS cluster")
    standardized_exprs = [
        f"try_divide({name} - {mean!r}D, {stddev!r}D)"
        for name, (mean, stddev) in zip(STYLE_FEATURES, moments)
    ]
    features_df = assemble_features(regulars, standardized_exprs)
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE
    ).fit(features_df)
    return model.transform(features_df).selectExpr(
        "player_id", "bigint(prediction) AS cluster"
    )
