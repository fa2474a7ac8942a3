-- uses: stage_rapid_feed, stage_crm_feed, match_pairs
WITH matches AS (
    SELECT right_id, left_id, updated_at FROM match_pairs
    JOIN stage_crm_feed ON left_feed = 'crm' AND left_id = record_id
)
SELECT record_id AS rapid_id,
       CASE WHEN email_address IS NULL THEN 'no_email'
            ELSE ['new', 'known', 'ambiguous'][least(count(left_id), 2) + 1] END AS status,
       count(left_id) AS match_count,
       first(left_id ORDER BY matches.updated_at DESC NULLS LAST, left_id DESC) AS crm_id
FROM stage_rapid_feed LEFT JOIN matches ON right_id = record_id
GROUP BY record_id, email_address
