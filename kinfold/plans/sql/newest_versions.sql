-- uses: cutoff
SELECT feed, last(version_id ORDER BY modified_at, version_id) AS version_id
FROM feed_versions, cutoff WHERE observed_at < day GROUP BY feed
