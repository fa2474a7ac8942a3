-- uses: link_sources, stage_acme_feed
WITH pairs AS (
    SELECT a.record_id AS acme_id, l.rapid_id, l.crm_id
    FROM stage_acme_feed AS a JOIN link_sources AS l USING (email_address)
    WHERE ('N/A' IN (a.name, l.name) OR a.name = l.name)
      AND (a.company_name = l.company_name OR a.company_domain = l.company_domain)
), members AS (
    SELECT record_id AS acme_id, rapid_id, crm_id, a.*, 1 AS rank,
           created_at AS acme_created, updated_at AS acme_updated
    FROM stage_acme_feed AS a LEFT JOIN pairs ON record_id = pairs.acme_id
    UNION ALL BY NAME
    SELECT acme_id, l.*, 2 AS rank
    FROM link_sources AS l
    LEFT JOIN pairs AS p
      ON p.rapid_id IS NOT DISTINCT FROM l.rapid_id AND p.crm_id IS NOT DISTINCT FROM l.crm_id
)
SELECT acme_id, rapid_id, crm_id,
       arg_min(COLUMNS('name|_address|phone|title|company|country|signals|call|color'), rank),
       arg_min(COLUMNS('_created|_updated'), rank)
FROM members GROUP BY acme_id, rapid_id, crm_id
