-- uses: raw_snapshots
WITH steps AS (
    SELECT feed, version_id,
           lag(version_id) OVER (PARTITION BY feed ORDER BY modified_at, version_id) AS previous_id
    FROM feed_versions
)
SELECT s.feed, s.version_id, r.* EXCLUDE (feed, version_id),
       count(*) FILTER (r.version_id = previous_id) AS copies_before,
       count(*) FILTER (r.version_id = s.version_id) AS copies_after
FROM steps AS s
JOIN raw_snapshots AS r ON r.feed = s.feed AND r.version_id IN (s.version_id, previous_id)
GROUP BY ALL HAVING copies_before <> copies_after
