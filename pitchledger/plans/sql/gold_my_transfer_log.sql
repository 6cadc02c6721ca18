WITH names AS (SELECT id, list(DISTINCT web_name) AS known_as FROM player_snapshots GROUP BY id)
SELECT event AS gameweek, sold, bought, element_out_cost / 10 AS price_out, element_in_cost / 10 AS price_in,
       transferred_at
FROM ${timed_transfers}
LEFT JOIN names leaving ON leaving.id = element_out
LEFT JOIN names joining ON joining.id = element_in,
unnest(coalesce(leaving.known_as, [NULL])) AS a (sold), unnest(coalesce(joining.known_as, [NULL])) AS b (bought)
