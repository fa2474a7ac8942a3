-- uses: fill_defaults
SELECT * FROM fill_defaults
WHERE 'N/A' NOT IN (country, company_industry) AND -1 NOT IN (company_employees, company_revenue)
