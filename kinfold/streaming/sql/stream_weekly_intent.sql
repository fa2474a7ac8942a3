-- uses: stage_rapid_feed, signal_topics
SELECT company_domain, CAST(date_trunc('week', updated_at) AS DATE) AS week_start, topic,
       count(*) AS sightings
FROM (SELECT DISTINCT * EXCLUDE (record_id) FROM stage_rapid_feed)
JOIN signal_topics USING (intent_signals)
WHERE company_domain IS NOT NULL AND updated_at IS NOT NULL GROUP BY ALL
