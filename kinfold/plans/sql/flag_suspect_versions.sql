-- uses: raw_snapshots, snapshot_changes
WITH sized AS (
    SELECT v.*, count(s.feed) AS row_count
    FROM feed_versions AS v LEFT JOIN raw_snapshots AS s USING (feed, version_id) GROUP BY ALL
), compared AS (
    SELECT *, (SELECT last(e.row_count ORDER BY e.modified_at, e.version_id) FROM sized AS e
               WHERE e.feed = v.feed AND e.row_count > 0
                 AND (e.modified_at, e.version_id) < (v.modified_at, v.version_id)) AS usual_rows
    FROM sized AS v
)
SELECT feed, version_id, row_count,
       CAST(sum(greatest(copies_after - copies_before, 0)) AS BIGINT) AS added_rows,
       CAST(sum(greatest(copies_before - copies_after, 0)) AS BIGINT) AS removed_rows,
       CASE WHEN row_count = 0 THEN 'empty'
            WHEN 10 * row_count < 8 * usual_rows THEN 'cut_short'
            WHEN count(copies_after) = 0 THEN 'unchanged'
            ELSE 'ok' END AS finding
FROM compared LEFT JOIN snapshot_changes USING (feed, version_id)
GROUP BY feed, version_id, row_count, usual_rows
