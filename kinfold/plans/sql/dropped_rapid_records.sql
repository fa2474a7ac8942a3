-- uses: stage_rapid_feed, keep_latest
SELECT record_id,
       CASE WHEN ip_address IS NULL THEN 'no_ip'
            WHEN kept_id IS NULL THEN 'undated_group'
            ELSE 'superseded'
       END AS reason,
       kept_id,
       email_address IS NOT NULL AND NOT EXISTS (
           FROM keep_latest AS k WHERE k.email_address = s.email_address) AS email_lost
FROM stage_rapid_feed AS s
LEFT JOIN (SELECT name, ip_address, min(record_id) AS kept_id FROM keep_latest GROUP BY ALL)
    USING (name, ip_address)
WHERE record_id NOT IN (SELECT record_id FROM keep_latest)
