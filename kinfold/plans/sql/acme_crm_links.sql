-- uses: match_pairs, staged_records
-- Acme linked directly with the crm, acme's values first.
WITH pairs AS (
    SELECT left_id AS acme_id, right_id AS crm_id FROM match_pairs
    WHERE left_feed = 'acme' AND right_feed = 'crm'
), members AS (
    SELECT record_id AS acme_id, crm_id, s.*
    FROM staged_records AS s LEFT JOIN pairs ON record_id = pairs.acme_id WHERE feed = 'acme'
    UNION ALL
    SELECT acme_id, record_id, s.*
    FROM staged_records AS s LEFT JOIN pairs ON record_id = pairs.crm_id WHERE feed = 'crm'
)
SELECT acme_id, crm_id, arg_min(COLUMNS('name|email|phone|title|domain'), feed),
       max(updated_at) AS updated_at
FROM members GROUP BY acme_id, crm_id
