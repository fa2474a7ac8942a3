-- uses: present_cells
SELECT feed, record_id, column_name,
       CASE WHEN column_name IN ('created_at', 'updated_at') THEN
                CASE WHEN NOT regexp_full_match(cell_text, '\d{4}-\d\d-\d\d') OR cell_text < '0001'
                          OR try_cast(cell_text AS DATE) IS NULL THEN 'bad_date' END
            WHEN column_name IN ('company_employees', 'company_revenue') THEN
                CASE WHEN NOT regexp_full_match(cell_text, '-?\d+') THEN 'bad_integer'
                     WHEN try_cast(cell_text AS INTEGER) IS NULL THEN 'out_of_range' END
            WHEN column_name <> 'do_not_call' AND length(cell_text) > 255 THEN 'too_long'
       END AS problem,
       cell_text
FROM present_cells WHERE problem IS NOT NULL
