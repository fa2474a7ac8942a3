-- uses: stage_rapid_feed
SELECT name, ip_address, count(*) AS sightings,
       min(created_at) AS first_created, max(updated_at) AS last_updated
FROM stage_rapid_feed GROUP BY name, ip_address
