-- uses: normalize_missing, conform_schema
SELECT cells.* REPLACE (
    coalesce(cells.name, 'N/A') AS name,
    CASE WHEN cells.phone_number LIKE '-%' THEN 'N/A' ELSE cells.phone_number END AS phone_number,
    typed.created_at AS created_at,
    typed.updated_at AS updated_at,
    typed.company_employees AS company_employees,
    typed.company_revenue AS company_revenue,
    cells.do_not_call = 'TRUE' AS do_not_call)
FROM normalize_missing AS cells
JOIN conform_schema AS typed ON cells.feed = typed.feed AND cells.record_id = typed.record_id
