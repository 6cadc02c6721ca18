"""Transfer analytics: current logs, revisions, payoff, holding periods, lineage and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.entities import (
    get_current_transfer_logs,
    get_current_valid_transfers,
    player_days,
)
from pitchledger.functions.market import tenths_to_millions
from pitchledger.functions.parsing import parse_timestamp, time_bucket
from pitchledger.operators.graphs import find_roots, page_rank
from pitchledger.operators.joins import as_of_join, lookup
from pitchledger.operators.ordering import add_running_extreme
from pitchledger.operators.snapshots import get_latest_rows_per_key, get_latest_values
from pitchledger.operators.trends import TimeSeriesWindow
from pitchledger.runtime import checkpoint, checkpoint_and_aggregate

SECONDS_PER_HOUR = 3600
# Logs up to this length resolve lineage in one array per entry; longer logs use joins.
SHORT_LOG_THRESHOLD = 512


def current_log(transfers: DataFrame, players: DataFrame) -> DataFrame:
    """Return each entry's latest transfer log, deduplicated and enriched with the latest player names."""
    player_names = get_latest_values(
        players.filter("web_name IS NOT NULL"), ["id"], ["web_name"]
    )
    transfer_log = lookup(
        get_current_transfer_logs(transfers),
        player_names.toDF("element_out", "sold"),
        "element_out",
    )
    return lookup(
        transfer_log, player_names.toDF("element_in", "bought"), "element_in"
    ).selectExpr(
        "entry_id",
        "event AS gameweek",
        "element_out AS player_out_id",
        "element_in AS player_in_id",
        "sold",
        "bought",
        f"{tenths_to_millions('element_out_cost')} AS price_out",
        f"{tenths_to_millions('element_in_cost')} AS price_in",
        f"{parse_timestamp('time')} AS transferred_at",
    )


def detect_log_revisions(transfers: DataFrame) -> DataFrame:
    """Detect transfers that are missing (`withdrawn`) or repriced (`corrected`) in the entry's next snapshot."""
    key_columns = ("entry_id", "event", "element_in", "element_out", "time")
    lead = TimeSeriesWindow(", ".join(key_columns)).following
    snapshot_dates = (
        transfers.select("entry_id", "snapshot_date")
        .distinct()
        .selectExpr(
            "*",
            f"{TimeSeriesWindow('entry_id').following('snapshot_date')} AS revised_on",
        )
    )
    transfer_versions = (
        transfers.groupBy(*key_columns, "snapshot_date")
        .agg(
            F.expr(
                "struct(max(element_in_cost) AS bought, max(element_out_cost) AS sold) AS costs"
            )
        )
        .selectExpr(
            "*",
            f"{lead('snapshot_date')} AS seen_again",
            f"{lead('costs')} AS next_costs",
        )
    )
    return (
        lookup(transfer_versions, snapshot_dates, ["entry_id", "snapshot_date"])
        .withColumn(
            "new_costs", F.expr("if(seen_again = revised_on, next_costs, NULL)")
        )
        .filter("revised_on IS NOT NULL AND new_costs IS DISTINCT FROM costs")
        .selectExpr(
            *key_columns,
            "revised_on",
            "if(new_costs IS NULL, 'withdrawn', 'corrected') AS revision",
            f"{tenths_to_millions('new_costs.bought - costs.bought')} AS price_in_chg",
            f"{tenths_to_millions('new_costs.sold - costs.sold')} AS price_out_chg",
        )
    )


def compute_transfer_payoff(
    transfers: DataFrame, players: DataFrame, hours: int = 336
) -> DataFrame:
    """Compute the incoming player's ownership at transfer time and both players' points over the next `hours`."""
    period_end_expr = f"timestamp_micros(unix_micros(transferred_at) + {hours * SECONDS_PER_HOUR * 1_000_000})"
    valid_transfers = checkpoint(get_current_valid_transfers(transfers))
    probes = valid_transfers.selectExpr(
        "*",
        f"""stack(4, 'in_start', element_in, transferred_at, 'in_end', element_in, {period_end_expr},
                     'out_start', element_out, transferred_at, 'out_end', element_out, {period_end_expr})
            AS (probe, player_id, instant)""",
    )
    player_snapshots = player_days(
        players, "snapshot_ts", "total_points", "ownership_pct"
    )

    def get_probe_value(probe: str, column: str = "total_points") -> str:
        return f"max({column}) FILTER (WHERE probe = '{probe}')"

    latest_snapshot_ts = players.selectExpr("max(snapshot_ts)").scalar()
    return (
        as_of_join(
            probes,
            player_snapshots,
            "player_id",
            "instant",
            ["snapshot_ts", "snapshot_date"],
        )
        .groupBy(*valid_transfers.columns)
        .agg(
            F.expr(f"{get_probe_value('in_start', 'ownership_pct')} AS ownership_in"),
            F.expr(
                f"{get_probe_value('in_end')} - {get_probe_value('in_start')} AS points_in"
            ),
            F.expr(
                f"{get_probe_value('out_end')} - {get_probe_value('out_start')} AS points_out"
            ),
        )
        .selectExpr("*", "points_in - points_out AS gain")
        .withColumn(
            "is_complete",
            F.coalesce(F.expr(period_end_expr) <= latest_snapshot_ts, F.lit(False)),
        )
    )


def holding_periods(transfers: DataFrame) -> DataFrame:
    """Match each purchase to the entry's next sale of that player, and compute the holding period and profit."""
    trades = (
        get_latest_rows_per_key(transfers, ["entry_id"])
        .selectExpr("*", f"{parse_timestamp('time')} AS traded_at")
        .selectExpr(
            "entry_id",
            "traded_at",
            "stack(2, element_in, element_in_cost, true, element_out, element_out_cost, false)"
            " AS (player_id, cost, is_purchase)",
        )
        .dropna(subset=["traded_at", "player_id"])
        .groupBy("entry_id", "player_id", "traded_at", "is_purchase")
        .agg(F.expr("max(cost) AS cost"))
    )
    # Sales sort before purchases with the same timestamp, so a purchase only matches a strictly later sale.
    with_sales = add_running_extreme(
        trades,
        keys=["entry_id", "player_id"],
        order=["traded_at", "is_purchase"],
        block=time_bucket("traded_at", SECONDS_PER_HOUR),
        value="if(is_purchase, NULL, struct(traded_at, cost))",
        name="sale",
        backwards=True,
    )
    return with_sales.filter("is_purchase").selectExpr(
        "entry_id",
        "player_id",
        "traded_at AS bought_at",
        "sale.traded_at AS sold_at",
        "(unix_micros(sale.traded_at) - unix_micros(traded_at)) div 1000000 AS held_seconds",
        f"{tenths_to_millions('sale.cost - cost')} AS profit_m",
    )


def _resolve_short_log_lineage(transfers: DataFrame) -> DataFrame:
    """Resolve lineage by aggregating each log in time order, so parents are processed before their children."""
    parent_condition = "earlier.element_in = swap.element_out AND earlier.transferred_at < swap.transferred_at"
    parent_expr = f"try_element_at(filter(traced, earlier -> {parent_condition}), -1)"
    lineage_expr = """struct(
        swap.transferred_at, swap.element_in, swap.element_out, coalesce(parent.depth, 0) + 1 AS depth,
        coalesce(parent.original_player_id, swap.element_out) AS original_player_id,
        coalesce(parent.chain_start, swap.transferred_at) AS chain_start)"""
    empty_array_expr = """CAST(array() AS array<struct<transferred_at timestamp, element_in bigint, element_out bigint,
        depth bigint, original_player_id bigint, chain_start timestamp>>)"""
    sorted_log_expr = "sort_array(collect_list(struct(transferred_at, ~element_out AS preference, element_in, element_out)))"
    merge_expr = f"(traced, swap) -> concat(traced, transform(array({parent_expr}), parent -> {lineage_expr}))"
    return (
        transfers.groupBy("entry_id")
        .agg(F.expr(f"{sorted_log_expr} AS swaps"))
        .selectExpr(
            "entry_id",
            f"inline_outer(aggregate(swaps, {empty_array_expr}, {merge_expr}))",
        )
    )


def _resolve_long_log_lineage(transfers: DataFrame) -> DataFrame:
    """Find each transfer's parent with a blockwise scan, then resolve its root by pointer jumping."""
    trades = transfers.selectExpr(
        "*",
        "stack(2, element_in, true, element_out, false) AS (player_id, is_purchase)",
    )
    sales = add_running_extreme(
        trades,
        keys=["entry_id", "player_id"],
        order=["transferred_at", "is_purchase"],
        block=time_bucket("transferred_at", SECONDS_PER_HOUR),
        value="if(is_purchase, struct(transferred_at, ~element_out AS preference, element_in, element_out), NULL)",
        name="bought",
    ).filter("NOT is_purchase")
    parent_expr = (
        "struct(entry_id, bought.transferred_at, bought.element_in, bought.element_out)"
    )
    parent_edges = sales.selectExpr(
        "struct(entry_id, transferred_at, element_in, element_out) AS node",
        f"if(bought IS NULL, NULL, {parent_expr}) AS parent",
    )
    return find_roots(parent_edges).selectExpr(
        "node.*",
        "hops + 1 AS depth",
        "root.element_out AS original_player_id",
        "root.transferred_at AS chain_start",
    )


def replacement_chains(
    transfers: DataFrame, short_log_threshold: int = SHORT_LOG_THRESHOLD
) -> DataFrame:
    """Trace each purchase back through earlier transfers to the original player in that squad slot.

    A transfer's parent is the entry's most recent earlier purchase of the outgoing player. Timestamp ties are
    broken by the lowest `element_out`.
    """
    valid_transfers = checkpoint(get_current_valid_transfers(transfers))
    long_log_entries, n_long_logs = checkpoint_and_aggregate(
        valid_transfers.groupBy("entry_id")
        .count()
        .filter(f"count > {short_log_threshold}")
        .select("entry_id"),
        "count(*)",
    )
    if not n_long_logs:
        return _resolve_short_log_lineage(valid_transfers)
    short_log_lineage = _resolve_short_log_lineage(
        lookup(valid_transfers, long_log_entries, "entry_id", "left_anti")
    )
    return short_log_lineage.unionByName(
        _resolve_long_log_lineage(
            lookup(valid_transfers, long_log_entries, "entry_id", "left_semi")
        )
    )


def transfer_pagerank(
    transfers: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute player PageRank over sold-to-bought edges, weighted by transfer count across all entries."""
    edges = (
        get_current_transfer_logs(transfers)
        .filter("element_out != element_in")
        .groupBy(F.expr("element_out AS source"), F.expr("element_in AS target"))
        .agg(F.expr("count(*) AS weight"))
    )
    return page_rank(edges, steps, damping).toDF(
        "player_id", "n_bought", "n_sold", "score"
    )
