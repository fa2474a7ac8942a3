-- uses: first_day = newest_contacts(cutoff: 2025-01-10)
-- uses: second_day = newest_contacts(cutoff: 2025-01-16)
-- uses: third_day = newest_contacts(cutoff: 2025-01-26)
SELECT DATE '2025-01-10' AS as_of, * FROM first_day
UNION ALL SELECT DATE '2025-01-16', * FROM second_day
UNION ALL SELECT DATE '2025-01-26', * FROM third_day
