"""Entry points that run each analytics query against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.analytics import (
    budget,
    careers,
    fixtures,
    lineups,
    market,
    players,
    sketches,
    squads,
    standings,
    transfers,
)
from pitchledger.sources.tables import read_table, read_tables


def calendar_day_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ownership and price changes over calendar-day intervals."""
    return players.calendar_day_trends(read_table(spark, data_dir, "player_snapshots"))


def filled_player_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forward-filled daily price and ownership series per player, for charts and date lookups."""
    return players.forward_fill_calendar(
        read_table(spark, data_dir, "player_snapshots")
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full daily snapshots into a change feed of added, removed and changed players."""
    return players.build_change_feed(read_table(spark, data_dir, "player_snapshots"))


def daily_transfer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily transfers in and out from counters that reset every gameweek."""
    return players.daily_transfer_flow(
        *read_tables(spark, data_dir, "player_snapshots", "gameweek_snapshots")
    )


def player_gameweek_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price range, opening and closing ownership, and points per player and gameweek."""
    return players.gameweek_summary(
        *read_tables(spark, data_dir, "player_snapshots", "gameweek_snapshots")
    )


def availability_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period in which a player was doubtful or unavailable, with the change in ownership."""
    return players.availability_spells(read_table(spark, data_dir, "player_snapshots"))


def player_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's minutes, points and expected goals per match from season-to-date totals."""
    return careers.build_player_match_log(
        *read_tables(spark, data_dir, "player_snapshots", "fixture_snapshots")
    )


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link player IDs across seasons and compare each opening price with the previous season's price and points."""
    return careers.build_career_stats(
        *read_tables(
            spark, data_dir, "season_player_snapshots", "season_gameweek_snapshots"
        )
    )


def set_piece_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in the order of penalty, corner and free-kick takers."""
    return players.set_piece_changes(read_table(spark, data_dir, "player_snapshots"))


def team_position_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily points, price and net transfers by league, team and position, with subtotals."""
    return players.team_position_rollup(read_table(spark, data_dir, "player_snapshots"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest ownership increases and decreases per position and day."""
    return market.daily_top_movers(read_table(spark, data_dir, "player_snapshots"))


def differential_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players on their position's Pareto frontier of high value and low ownership."""
    return market.differential_frontier(read_table(spark, data_dir, "player_snapshots"))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change with the transfer pressure from the previous snapshot."""
    return market.price_change_events(read_table(spark, data_dir, "player_snapshots"))


def pressure_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well transfer pressure predicts next-day price changes."""
    return market.pressure_calibration(read_table(spark, data_dir, "player_snapshots"))


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every league's standings from the latest known state of each match."""
    return fixtures.league_table(read_table(spark, data_dir, "fixture_snapshots"))


def fixture_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's fixture difficulty over the next five gameweeks, including blank and double gameweeks."""
    table_names = ("fixture_snapshots", "team_snapshots", "gameweek_snapshots")
    return fixtures.fixture_outlook(*read_tables(spark, data_dir, *table_names))


def fixture_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when matches were postponed, rescheduled or moved."""
    return fixtures.detect_reschedules(read_table(spark, data_dir, "fixture_snapshots"))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team Elo ratings after each gameweek, accounting for opponent strength."""
    return fixtures.compute_elo_ratings(
        read_table(spark, data_dir, "fixture_snapshots")
    )


def current_transfer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry's current transfer log with the latest player names."""
    return transfers.current_log(
        *read_tables(spark, data_dir, "transfer_snapshots", "player_snapshots")
    )


def transfer_log_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transfers that were removed or repriced in a later snapshot."""
    return transfers.detect_log_revisions(
        read_table(spark, data_dir, "transfer_snapshots")
    )


def transfer_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incoming and outgoing players' points over the two weeks after each transfer."""
    return transfers.compute_transfer_payoff(
        *read_tables(spark, data_dir, "transfer_snapshots", "player_snapshots")
    )


def holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase to the subsequent sale of that player and compute the holding period and profit."""
    return transfers.holding_periods(read_table(spark, data_dir, "transfer_snapshots"))


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each purchase back to the original player in that squad slot."""
    return transfers.replacement_chains(
        read_table(spark, data_dir, "transfer_snapshots")
    )


def transfer_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank on the transfer graph."""
    return transfers.transfer_pagerank(
        read_table(spark, data_dir, "transfer_snapshots")
    )


def roster_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the roster's value, points, ownership and absences per snapshot date."""
    return squads.get_latest_squads(
        *read_tables(spark, data_dir, "player_snapshots", "roster")
    )


def entry_squads_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest squad details for every tracked entry."""
    return squads.squads_latest(
        *read_tables(spark, data_dir, "pick_snapshots", "player_snapshots")
    )


def entry_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five fastest-rising players that each entry does not own."""
    return squads.top_movers(
        *read_tables(spark, data_dir, "pick_snapshots", "player_snapshots")
    )


def affordable_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best in-form replacement within the entry's budget for every owned player."""
    table_names = ("pick_snapshots", "history_snapshots", "player_snapshots")
    return squads.affordable_replacements(*read_tables(spark, data_dir, *table_names))


def best_budget_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each league's highest-scoring 15-player squad within a budget of 100 million."""
    return budget.best_budget_squad(
        *read_tables(spark, data_dir, "player_snapshots", "element_types")
    )


def effective_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ownership, starts and captaincy across tracked entries, per player and gameweek."""
    return lineups.effective_ownership(read_table(spark, data_dir, "pick_snapshots"))


def lineup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lineup's points from player snapshots and join the score reported by the game."""
    table_names = (
        "pick_snapshots",
        "player_snapshots",
        "gameweek_snapshots",
        "history_snapshots",
    )
    return lineups.lineup_points(*read_tables(spark, data_dir, *table_names))


def chip_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries that played each chip per gameweek and compute their average points advantage."""
    return lineups.chip_usage(
        *read_tables(spark, data_dir, "pick_snapshots", "history_snapshots")
    )


def picks_transfers_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between each entry's lineup changes and its logged transfers."""
    return lineups.reconcile_with_transfers(
        *read_tables(spark, data_dir, "pick_snapshots", "transfer_snapshots")
    )


def entry_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall ranking of all entries after each gameweek."""
    return standings.entry_standings(read_table(spark, data_dir, "history_snapshots"))


def tag_group_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings within each group of entries that share a profile tag."""
    return standings.tag_group_standings(
        *read_tables(spark, data_dir, "entry_snapshots", "history_snapshots")
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct entries that bought each player, per gameweek and over the season."""
    return sketches.distinct_buyers(read_table(spark, data_dir, "transfer_snapshots"))


def approx_ownership_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ownership quantiles per position."""
    return sketches.ownership_quantiles(read_table(spark, data_dir, "player_snapshots"))


def approx_most_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each gameweek's most-bought players across all entries."""
    return sketches.most_bought(read_table(spark, data_dir, "transfer_snapshots"))
