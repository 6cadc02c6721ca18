"""Player history analytics: daily time series, change feeds, gameweek summaries and periods of unavailability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.entities import STATUS_AVAILABLE, gameweek_days, player_days
from pitchledger.functions.market import tenths_to_millions
from pitchledger.operators.joins import lookup
from pitchledger.operators.trends import OWNERSHIP_LAGS, PLAYER_WINDOW, TimeSeriesWindow

PRICE_LAG_DAYS = (1, 7)
CHANGE_TRACKED_COLUMNS = (
    "element_type",
    "news",
    "now_cost",
    "penalties_order",
    "status",
    "team",
    "web_name",
)
SET_PIECE_ORDERS = {
    "penalties": "penalties_order",
    "corners": "corners_and_indirect_freekicks_order",
    "free_kicks": "direct_freekicks_order",
}


def calendar_day_trends(players: DataFrame) -> DataFrame:
    """Compute ownership and price changes over calendar days, so missing snapshots do not extend the lookback."""
    calendar_change = PLAYER_WINDOW.calendar_change
    return player_days(players, "price_m", "ownership_pct").selectExpr(
        "*",
        *(
            f"{calendar_change('ownership_pct', days)} AS ownership_chg_{days}d"
            for days in OWNERSHIP_LAGS
        ),
        *(
            f"{calendar_change('price_m', days)} AS price_chg_{days}d"
            for days in PRICE_LAG_DAYS
        ),
    )


def forward_fill_calendar(players: DataFrame) -> DataFrame:
    """Build a gap-free daily series per player by forward-filling price and ownership.

    Nulls are filled in the existing snapshots first; each row is then exploded into the days before the next snapshot.
    """
    cumulative = PLAYER_WINDOW.so_far
    return (
        player_days(players, "price_m", "ownership_pct")
        .selectExpr(
            "player_id",
            "snapshot_date",
            f"{cumulative('last(price_m, true)')} AS price_m",
            f"{cumulative('last(ownership_pct, true)')} AS ownership_pct",
            f"{cumulative('max(if(ownership_pct IS NULL, NULL, snapshot_date))')} AS ownership_date",
            f"coalesce({PLAYER_WINDOW.following('snapshot_date')} - 1, snapshot_date) AS stands_until",
        )
        .selectExpr(
            "*",
            "explode(sequence(unix_date(snapshot_date), unix_date(stands_until))) AS day",
        )
        .selectExpr(
            "player_id",
            "date_from_unix_date(day) AS calendar_date",
            "day = unix_date(snapshot_date) AS is_observed",
            "price_m",
            "ownership_pct",
            "bigint(day - unix_date(ownership_date)) AS ownership_age_days",
        )
    )


def build_change_feed(players: DataFrame) -> DataFrame:
    """Return the players added, removed or changed between consecutive snapshot dates."""
    snapshot_dates = players.selectExpr(
        "sort_array(collect_set(snapshot_date)) AS days"
    ).selectExpr(
        """inline(transform(days, (day, position) -> struct(
            day AS snapshot_date, get(days, position - 1) AS day_before, get(days, position + 1) AS day_after)))"""
    )
    changed_cols_expr = ", ".join(
        f"if({name} <=> {PLAYER_WINDOW.previous(name)}, NULL, '{name}')"
        for name in CHANGE_TRACKED_COLUMNS
    )
    snapshot_diffs = player_days(players, *CHANGE_TRACKED_COLUMNS).selectExpr(
        "player_id",
        "snapshot_date",
        f"{PLAYER_WINDOW.previous('snapshot_date')} AS seen_before",
        f"{PLAYER_WINDOW.following('snapshot_date')} AS seen_after",
        f"concat_ws(',', {changed_cols_expr}) AS differing",
    )
    added_or_changed_expr = """
        CASE WHEN day_before IS NULL THEN NULL WHEN seen_before IS DISTINCT FROM day_before THEN 'added'
             WHEN differing != '' THEN 'changed' END"""
    removed_expr = "if(seen_after IS DISTINCT FROM day_after, 'removed', NULL)"
    return (
        lookup(snapshot_diffs, snapshot_dates, "snapshot_date")
        .selectExpr(
            "player_id",
            f"""stack(2, snapshot_date, day_before, {added_or_changed_expr}, day_after, snapshot_date, {removed_expr})
                AS (snapshot_date, previous_date, change_type)""",
            "differing",
        )
        .filter("change_type IS NOT NULL")
        .selectExpr(
            "snapshot_date",
            "player_id",
            "previous_date",
            "change_type",
            "if(change_type = 'changed', differing, NULL) AS changed_fields",
        )
    )


def daily_transfer_flow(players: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Compute transfers in and out since each player's previous snapshot, from counters that reset every gameweek."""
    lag = PLAYER_WINDOW.previous

    def build_delta_expr(counter_col: str) -> str:
        return f"""
            CASE WHEN {lag("snapshot_date")} IS NULL THEN NULL
                 WHEN gameweek <=> {lag("gameweek")} THEN {PLAYER_WINDOW.change(counter_col)}
                 ELSE {counter_col} END"""

    snapshots = player_days(players, "transfers_in_event", "transfers_out_event")
    return (
        lookup(snapshots, gameweek_days(gameweeks), "snapshot_date")
        .selectExpr(
            "player_id",
            "snapshot_date",
            "gameweek",
            f"bigint(datediff(snapshot_date, {lag('snapshot_date')})) AS days_covered",
            f"{build_delta_expr('transfers_in_event')} AS bought",
            f"{build_delta_expr('transfers_out_event')} AS sold",
        )
        .selectExpr("*", "bought - sold AS net")
    )


def _non_null_by_date_expr(agg_func: str, column: str) -> str:
    """Build a SQL expression for the earliest (`min_by`) or latest (`max_by`) non-null value of `column`."""
    return f"{agg_func}({column}, if({column} IS NULL, NULL, snapshot_date))"


def gameweek_scores(players: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Return each player's latest non-null `score` per gameweek."""
    snapshots = players.selectExpr("id AS player_id", "snapshot_date", "event_points")
    return (
        lookup(snapshots, gameweek_days(gameweeks), "snapshot_date", "inner")
        .groupBy("player_id", "gameweek")
        .agg(F.expr(f"{_non_null_by_date_expr('max_by', 'event_points')} AS score"))
    )


def gameweek_summary(players: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Summarize price range, opening and closing ownership, and points per player and gameweek."""
    snapshots = player_days(players, "price_m", "ownership_pct", "event_points")
    return (
        lookup(snapshots, gameweek_days(gameweeks), "snapshot_date", "inner")
        .groupBy("player_id", "gameweek")
        .agg(
            F.expr("count(*) AS n_snapshots"),
            F.expr(f"{_non_null_by_date_expr('min_by', 'price_m')} AS price_open"),
            F.expr(f"{_non_null_by_date_expr('max_by', 'price_m')} AS price_close"),
            F.expr("min(price_m) AS price_low"),
            F.expr("max(price_m) AS price_high"),
            F.expr(
                f"{_non_null_by_date_expr('min_by', 'ownership_pct')} AS ownership_open"
            ),
            F.expr(
                f"{_non_null_by_date_expr('max_by', 'ownership_pct')} AS ownership_close"
            ),
            F.expr(f"{_non_null_by_date_expr('max_by', 'event_points')} AS points"),
        )
    )


def availability_spells(players: DataFrame) -> DataFrame:
    """Return each contiguous period in which a player was doubtful or unavailable, with the change in ownership."""
    # Gaps and islands: rows in the same period share a running count of snapshots with an available status.
    spell_id_expr = PLAYER_WINDOW.so_far(f"count_if(status = '{STATUS_AVAILABLE}')")
    return (
        player_days(
            players.filter("status IS NOT NULL"), "status", "news", "ownership_pct"
        )
        .selectExpr(
            "*",
            f"{spell_id_expr} AS spell",
            f"{PLAYER_WINDOW.following('snapshot_date')} AS next_date",
        )
        .filter(f"status != '{STATUS_AVAILABLE}'")
        .groupBy("player_id", "spell")
        .agg(
            F.expr("min(snapshot_date) AS start_date"),
            F.expr("max(snapshot_date) AS end_date"),
            F.expr("count(*) AS n_snapshots"),
            F.expr("min_by(status, snapshot_date) AS first_status"),
            F.expr("min_by(news, snapshot_date) AS first_news"),
            F.expr("max_by(next_date, snapshot_date) AS return_date"),
            F.expr(
                "max_by(ownership_pct, snapshot_date) - min_by(ownership_pct, snapshot_date) AS ownership_chg"
            ),
        )
        .drop("spell")
    )


def set_piece_changes(players: DataFrame) -> DataFrame:
    """Detect when a player gained or lost a set-piece duty, or changed rank in the team's order of takers."""
    stack_args = ", ".join(
        f"'{duty}', {column}" for duty, column in SET_PIECE_ORDERS.items()
    )
    lag = TimeSeriesWindow("player_id, duty").previous
    change_type_expr = """
        CASE WHEN old_order IS NULL THEN 'gained' WHEN new_order IS NULL THEN 'lost'
             WHEN new_order < old_order THEN 'promoted' ELSE 'demoted' END"""
    return (
        player_days(players, *SET_PIECE_ORDERS.values())
        .selectExpr(
            "player_id",
            "snapshot_date",
            f"stack({len(SET_PIECE_ORDERS)}, {stack_args}) AS (duty, new_order)",
        )
        .selectExpr(
            "*",
            f"{lag('new_order')} AS old_order",
            f"{lag('snapshot_date')} AS seen_before",
        )
        .filter("seen_before IS NOT NULL AND old_order IS DISTINCT FROM new_order")
        .selectExpr(
            "player_id",
            "snapshot_date",
            "duty",
            "old_order",
            "new_order",
            f"{change_type_expr} AS change_type",
        )
    )


def team_position_rollup(players: DataFrame) -> DataFrame:
    """Aggregate daily points, price and net transfers by league, team and position, with subtotals at each level.

    Rows are pre-aggregated by position, so only those totals are replicated across the four grouping sets.
    """
    group_cols = ("snapshot_date", "league_id", "team", "element_type")
    position_totals = (
        player_days(
            players,
            *group_cols[1:],
            "status",
            "total_points",
            "now_cost",
            "net_transfers_event",
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n_players"),
            F.expr(f"count_if(status = '{STATUS_AVAILABLE}') AS n_available"),
            F.expr("sum(total_points) AS total_points"),
            F.expr("sum(now_cost) AS total_cost"),
            F.expr("count(now_cost) AS n_priced"),
            F.expr("sum(net_transfers_event) AS net_transfers"),
        )
    )
    return (
        position_totals.groupingSets(
            [group_cols[:depth] for depth in (4, 3, 2, 1)], *group_cols
        )
        .agg(
            F.expr(
                "array('position', 'team', 'league', 'all')[bit_count(grouping_id())] AS level"
            ),
            F.expr("sum(n_players) AS n_players"),
            F.expr("sum(n_available) AS n_available"),
            F.expr("sum(total_points) AS total_points"),
            F.expr(
                f"{tenths_to_millions('try_divide(sum(total_cost), sum(n_priced))')} AS avg_price_m"
            ),
            F.expr("sum(net_transfers) AS net_transfers"),
        )
        .selectExpr("snapshot_date", "level", "* EXCEPT (snapshot_date, level)")
    )
