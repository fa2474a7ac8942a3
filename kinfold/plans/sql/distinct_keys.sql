-- uses: fill_defaults
SELECT DISTINCT company_name FROM fill_defaults
