-- Player days with their trends. Each row looks back into the list of its player's values so far.
SELECT * EXCLUDE (owned, prices), owned[-2] AS ownership_pct_prev,
       owned[-1] - owned[-2] AS ownership_chg_1d, owned[-1] - owned[-4] AS ownership_chg_3d,
       owned[-1] - owned[-8] AS ownership_chg_7d,
       prices[-1] - prices[-2] AS price_chg_1d, prices[-1] - prices[1] AS price_chg_since_start
FROM (
    SELECT *, list(ownership_pct) OVER so_far AS owned, list(price_m) OVER so_far AS prices
    FROM ${player_days} WINDOW so_far AS (PARTITION BY id ORDER BY snapshot_date)
)
