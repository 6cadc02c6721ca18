-- Each distinct capture with its parsed document, main records and status.
WITH parsed AS (
    SELECT *, CAST(timezone('UTC', snapshot_ts) AS DATE) AS snapshot_date,
           CAST(CASE WHEN json_valid(payload) THEN payload END AS JSON) AS document
    FROM (SELECT DISTINCT * FROM feed_payloads)
)
SELECT *,
       CASE WHEN feed = 'bootstrap' THEN json_extract(document, '$.elements[*]')
            WHEN feed = 'history' THEN json_extract(document, '$.current[*]')
            WHEN feed = 'picks' THEN json_extract(document, '$.picks[*]')
            WHEN feed IN ('fixtures', 'transfers') THEN json_extract(document, '$[*]')
            WHEN feed = 'entry' AND len(json_keys(document)) > 0 THEN [document] END AS records,
       CASE WHEN payload IS NULL THEN 'missing'
            WHEN document IS NULL THEN 'malformed'
            WHEN feed = 'bootstrap' AND json_type(document, ['$.teams', '$.element_types', '$.elements'])
                 IS DISTINCT FROM ['ARRAY', 'ARRAY', 'ARRAY'] THEN 'incomplete'
            WHEN len(records) > 0 THEN 'ok' ELSE 'empty' END AS status
FROM parsed
