-- uses: stage_rapid_feed
SELECT * EXCLUDE (created_at, updated_at), min(created_at) OVER visitor AS created_at, updated_at
FROM stage_rapid_feed
WHERE ip_address IS NOT NULL
WINDOW visitor AS (PARTITION BY name, ip_address)
QUALIFY updated_at = max(updated_at) OVER visitor
