-- uses: raw_snapshots
-- Snapshot rows with an id. Rows that tie in the order are identical, so any numbering will do.
SELECT feed, row_number() OVER (ORDER BY s) AS record_id, * EXCLUDE (feed) FROM raw_snapshots AS s
