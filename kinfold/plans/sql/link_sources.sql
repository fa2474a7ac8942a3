-- uses: keep_latest, stage_crm_feed, match_pairs
-- A linked row is a set of records; each field comes from its most trusted record that has one.
WITH pairs AS (
    SELECT right_id AS rapid_id, left_id AS crm_id FROM match_pairs
    WHERE left_feed = 'crm' AND right_id IN (SELECT record_id FROM keep_latest)
), links AS (
    SELECT * FROM pairs
    UNION ALL SELECT record_id, NULL FROM keep_latest ANTI JOIN pairs ON record_id = rapid_id
    UNION ALL SELECT NULL, record_id FROM stage_crm_feed ANTI JOIN pairs ON record_id = crm_id
), members AS (
    SELECT *, 1 AS rank, created_at AS rapid_created, updated_at AS rapid_updated
    FROM links JOIN keep_latest ON record_id = rapid_id
    UNION ALL BY NAME
    SELECT *, 2 AS rank, created_at AS crm_created, updated_at AS crm_updated
    FROM links JOIN stage_crm_feed ON record_id = crm_id
)
SELECT rapid_id, crm_id,
       arg_min(COLUMNS('name|_address|phone|title|domain|signals|call|color'), rank),
       arg_min(COLUMNS('_created|_updated'), rank)
FROM members GROUP BY rapid_id, crm_id
