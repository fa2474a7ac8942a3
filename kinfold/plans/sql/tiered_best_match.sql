-- uses: standardize_contacts, stage_crm_feed
WITH r AS (SELECT record_id AS rapid_id, * FROM standardize_contacts WHERE feed = 'rapid'),
     c AS (SELECT record_id AS crm_id, *, count(*) OVER (PARTITION BY email_key) AS holders
           FROM standardize_contacts WHERE feed = 'crm'),
qualified AS (
    SELECT rapid_id, crm_id, 1 AS tier FROM r JOIN c USING (email_key, name_key)
    UNION ALL SELECT rapid_id, crm_id, 2 FROM r JOIN c USING (phone_key, name_key)
    UNION ALL SELECT rapid_id, crm_id, 3 FROM r JOIN c USING (domain_key, name_key)
    UNION ALL SELECT rapid_id, crm_id, 4 FROM r JOIN c USING (email_key) WHERE holders = 1
), strictest AS (
    SELECT qualified.*, updated_at FROM qualified JOIN stage_crm_feed ON record_id = crm_id
    QUALIFY tier = min(tier) OVER (PARTITION BY rapid_id)
)
SELECT rapid_id, min(tier) AS tier, count(crm_id) AS candidates,
       first(crm_id ORDER BY updated_at DESC NULLS LAST, crm_id DESC) AS crm_id
FROM r LEFT JOIN strictest USING (rapid_id) GROUP BY rapid_id
