-- uses: fill_defaults
SELECT name, phone_number, count(*) AS row_count,
       min(created_at) AS first_created, max(updated_at) AS last_updated,
       strftime(first_created, '%m/%d/%y') AS first_created_text,
       strftime(last_updated, '%m/%d/%y') AS last_updated_text,
       coalesce(max(strftime(updated_at, '%m/%d/%y')) <> last_updated_text, FALSE) AS stale_survivor
FROM fill_defaults GROUP BY name, phone_number
