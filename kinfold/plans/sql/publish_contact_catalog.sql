-- uses: newest_combined, stored = newest_combined(cutoff: 2025-01-20)
SELECT 'old' AS state, * FROM stored UNION ALL SELECT 'new', * FROM newest_combined
