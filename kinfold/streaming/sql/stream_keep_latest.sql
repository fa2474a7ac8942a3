-- uses: stage_rapid_feed
SELECT name, ip_address, record_id, email_address, phone_number, company_name,
       min(created_at) OVER visitor AS created_at, updated_at, count(*) OVER visitor AS sightings,
       coalesce(max(do_not_call) OVER visitor, FALSE) AS do_not_call
FROM stage_rapid_feed
WHERE name <> 'N/A' AND ip_address IS NOT NULL
WINDOW visitor AS (PARTITION BY name, ip_address)
QUALIFY 1 = row_number() OVER (visitor ORDER BY updated_at DESC NULLS LAST, record_id DESC)
