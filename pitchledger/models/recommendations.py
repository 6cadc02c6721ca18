"""Transfer recommendations for each entry, based on association rules over player co-ownership."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.operators.joins import lookup
from pitchledger.operators.ordering import top_n_per_group
from pitchledger.runtime import (
    checkpoint,
    checkpoint_and_aggregate,
    overridden,
    limit_task_size,
)

PAIRS_PER_TASK = 1_000_000
COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


def mine_association_rules(baskets: DataFrame, owner_counts: DataFrame) -> DataFrame:
    """Return `owned` -> `player_id` rules, where `confidence` is the share of owners of `owned` who have had both.

    The denominator is smoothed by one to discount rules with low support. A basket is the set of players an entry
    has fielded in a season, typically a few dozen, and pair counts are partially aggregated before the shuffle.
    """
    pair_counts = (
        baskets.selectExpr("basket", "explode(basket) AS owned")
        .selectExpr("owned", "explode(basket) AS player_id")
        .filter("owned != player_id")
        .groupBy("owned", "player_id")
        .agg(F.expr("count(*) AS n_both"))
    )
    return lookup(
        pair_counts, owner_counts.withColumnRenamed("player_id", "owned"), "owned"
    ).selectExpr("owned", "player_id", "n_both / (n_owners + 1) AS confidence")


def recommend(holdings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` players that each entry in `holdings` (`entry_id`, `element`) has never owned.

    A candidate's score is the highest confidence of any rule from the entry's players to it, or 0; ties go to the
    more widely owned player. An entry excludes at most its basket from any ranking, so each player's rules and the
    popularity ranking are pruned to `limit` plus the largest basket size. Pruning does not change the result.

    Baskets explode into far more pairs and candidates, so tasks are sized by those counts rather than input bytes.
    """
    spark = holdings.sparkSession
    with limit_task_size(spark):
        baskets, (max_basket_size, n_pairs) = checkpoint_and_aggregate(
            holdings.groupBy("entry_id").agg(F.expr("collect_set(element) AS basket")),
            f"struct(coalesce(max(size(basket)), 0), coalesce(sum(size(basket) * (size(basket) + {limit}L)), 0))",
        )
        n_partitions = max(
            spark.sparkContext.defaultParallelism, math.ceil(n_pairs / PAIRS_PER_TASK)
        )
        with overridden(
            spark,
            {
                "spark.sql.shuffle.partitions": str(n_partitions),
                COALESCE_PARTITIONS_CONF: "false",
            },
        ):
            return checkpoint(
                _top_recommendations(
                    baskets.repartition(n_partitions), max_basket_size, limit
                )
            )


def _top_recommendations(
    baskets: DataFrame, max_basket_size: int, limit: int
) -> DataFrame:
    owner_counts = (
        baskets.selectExpr("explode(basket) AS player_id")
        .groupBy("player_id")
        .agg(F.expr("count(*) AS n_owners"))
    )
    ranking_expr = "sort_array(collect_list(struct(-confidence AS doubt, -n_owners AS rarity, player_id))) AS ranking"
    most_owned = owner_counts.orderBy(F.desc("n_owners"), "player_id").limit(
        limit + max_basket_size
    )
    popularity_ranking = most_owned.selectExpr("*", "0D AS confidence").selectExpr(
        ranking_expr
    )
    rules = lookup(
        mine_association_rules(baskets, owner_counts), owner_counts, "player_id"
    )
    top_rules = top_n_per_group(
        rules,
        ["owned"],
        "confidence DESC, n_owners DESC, player_id",
        limit + max_basket_size,
    )
    rule_rankings = top_rules.groupBy("owned").agg(F.expr(ranking_expr))
    unowned_expr = f"slice(filter(ranking, offer -> NOT array_contains(basket, offer.player_id)), 1, {limit})"
    candidates = (
        lookup(
            baskets.selectExpr("*", "explode(basket) AS owned"),
            rule_rankings,
            "owned",
            "inner",
        )
        .drop("owned")
        .unionByName(baskets.withColumn("ranking", popularity_ranking.scalar()))
        .selectExpr("entry_id", f"inline_outer({unowned_expr})")
        .filter("player_id IS NOT NULL")
        .groupBy("entry_id", "player_id", "rarity")
        .agg(F.expr("min(doubt) AS doubt"))
    )
    top_candidates = top_n_per_group(
        candidates, ["entry_id"], "doubt, rarity, player_id", limit
    )
    return top_candidates.select("entry_id", "place", "player_id")


def exclude_last_two_gameweeks(picks: DataFrame) -> DataFrame:
    """Return the training picks, holding out the last two gameweeks for evaluation."""
    return picks.filter(F.col("event") < picks.selectExpr("max(event) - 1").scalar())
