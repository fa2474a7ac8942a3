-- uses: classified_lines
PIVOT (
    SELECT file_id, line_no, feed, column_name,
           nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
               AS content
    FROM (SELECT *, unnest(names) AS column_name, unnest(cells) AS cell
          FROM classified_lines WHERE reason IS NULL)
)
ON column_name IN ('name', 'email_address', 'phone_number', 'title', 'company_name',
                   'company_domain', 'created_at', 'updated_at', 'favorite_color', 'country',
                   'company_industry', 'company_employees', 'company_revenue', 'ip_address',
                   'intent_signals', 'do_not_call')
USING max(content)
