WITH days AS ${player_days},
starts AS (
    SELECT player_id, web_name, team, element_type, snapshot_date AS valid_from FROM days
    QUALIFY (web_name, team, element_type)
            IS DISTINCT FROM lag((web_name, team, element_type)) OVER (PARTITION BY id ORDER BY snapshot_date)
), versions AS (
    SELECT player_id, row_number() OVER w AS version, web_name, team, element_type, valid_from,
           lead(valid_from) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY player_id ORDER BY valid_from)
)
SELECT v.*, count(*) AS n_snapshots
FROM versions v JOIN days d
  ON d.id = v.player_id AND d.snapshot_date >= valid_from AND (valid_to IS NULL OR d.snapshot_date < valid_to)
GROUP BY ALL
