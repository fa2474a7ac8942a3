-- uses: fill_defaults, donors
SELECT f.* REPLACE (d.country AS country, d.company_industry AS company_industry,
                    d.company_employees AS company_employees, d.company_revenue AS company_revenue)
FROM fill_defaults AS f JOIN donors AS d ON f.company_name = d.company_name
UNION ALL
SELECT * FROM fill_defaults ANTI JOIN donors USING (company_name)
