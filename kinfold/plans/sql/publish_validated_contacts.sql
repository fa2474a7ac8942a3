-- uses: gate_feed_versions
-- uses: first_day = newest_contacts(cutoff: 2025-01-10)
-- uses: second_day = newest_contacts(cutoff: 2025-01-14)
-- uses: third_day = newest_contacts(cutoff: 2025-01-26)
-- uses: fourth_day = newest_contacts(cutoff: 2025-01-31)
WITH results AS (
    SELECT DATE '2025-01-10' AS published_day, * FROM first_day
    UNION ALL SELECT DATE '2025-01-14', * FROM second_day
    UNION ALL SELECT DATE '2025-01-26', * FROM third_day
    UNION ALL SELECT DATE '2025-01-31', * FROM fourth_day
), days AS (
    SELECT CAST(unnest(['2025-01-10', '2025-01-14', '2025-01-26', '2025-01-31']) AS DATE) AS run_day
), faults AS (
    SELECT run_day, feed, arg_max(bad_rows, (modified_at, version_id)) AS bad_rows
    FROM days
    LEFT JOIN (feed_versions JOIN gate_feed_versions USING (feed, version_id))
        ON observed_at < run_day
    GROUP BY ALL
), runs AS (
    SELECT run_day, CAST(coalesce(sum(bad_rows), 0) AS BIGINT) AS bad_rows FROM faults GROUP BY ALL
)
FROM (
    SELECT *, max(run_day) FILTER (bad_rows = 0) OVER (ORDER BY run_day) AS published_day FROM runs
)
JOIN results USING (published_day)
