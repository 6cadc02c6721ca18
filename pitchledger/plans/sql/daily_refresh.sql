WITH days AS (
    SELECT *, selected_by_percent AS ownership_pct FROM ${player_records} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY league_id, record_no DESC) = 1
), histories AS (
    SELECT *, list(ownership_pct) OVER (PARTITION BY id ORDER BY snapshot_date) AS owned
    FROM days QUALIFY snapshot_date = max(snapshot_date) OVER ()
)
SELECT snapshot_date, web_name, price_m, ownership_pct, owned[-1] - owned[-2] AS ownership_chg_1d,
       owned[-1] - owned[-4] AS ownership_chg_3d, owned[-1] - owned[-8] AS ownership_chg_7d, net_transfers_event,
       if(ownership_pct > 0, net_transfers_event / (ownership_pct * 100000), NULL) AS transfer_pressure
FROM histories ANTI JOIN roster USING (web_name) WHERE minutes > 0
