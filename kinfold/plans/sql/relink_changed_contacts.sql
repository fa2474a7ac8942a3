-- uses: newest_combined, stored = newest_combined(cutoff: 2025-01-20)
SELECT * EXCLUDE (is_old), count(*) FILTER (is_old) AS copies_before,
       count(*) FILTER (NOT is_old) AS copies_after
FROM (SELECT *, TRUE AS is_old FROM stored UNION ALL SELECT *, FALSE FROM newest_combined)
GROUP BY ALL HAVING copies_before <> copies_after
