-- uses: numbered_snapshots, cells = normalize_missing(raw_records: snapshot_records)
-- uses: typed = conform_schema(raw_records: snapshot_records)
WITH faults AS (
    SELECT s.feed, s.version_id,
           (c.created_at IS NULL) <> (t.created_at IS NULL)
           OR (c.updated_at IS NULL) <> (t.updated_at IS NULL)
           OR (c.company_employees IS NULL) <> (t.company_employees IS NULL)
           OR (c.company_revenue IS NULL) <> (t.company_revenue IS NULL) AS is_bad
    FROM numbered_snapshots AS s JOIN cells AS c USING (record_id) JOIN typed AS t USING (record_id)
), counted AS (
    SELECT v.*, count(is_bad) AS row_count, count(*) FILTER (is_bad) AS bad_rows
    FROM feed_versions AS v LEFT JOIN faults USING (feed, version_id) GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN bad_rows > 0 THEN 'refused'
                   WHEN EXISTS (FROM counted AS e WHERE e.feed = v.feed AND e.bad_rows = 0
                                AND (e.observed_at, e.version_id) < (v.observed_at, v.version_id)
                                AND (e.modified_at, e.version_id) > (v.modified_at, v.version_id))
                        THEN 'stale'
                   ELSE 'loaded' END AS status
    FROM counted AS v
)
SELECT version_id, feed, row_count, bad_rows, status,
       status = 'loaded' AND 1 = row_number() OVER (
           PARTITION BY feed, status ORDER BY observed_at DESC, version_id DESC) AS is_current
FROM judged
