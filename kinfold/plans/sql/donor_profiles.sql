-- uses: fill_defaults, complete_rows, donors
SELECT company_name, contact_rows, coalesce(n, 0) AS complete_rows, name AS donor_name,
       country, company_industry, company_employees, company_revenue
FROM (SELECT company_name, count(*) AS contact_rows FROM fill_defaults GROUP BY ALL)
LEFT JOIN (SELECT company_name, count(*) AS n FROM complete_rows GROUP BY ALL) USING (company_name)
LEFT JOIN donors USING (company_name)
