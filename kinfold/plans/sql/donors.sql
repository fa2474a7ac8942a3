-- uses: complete_rows
SELECT * FROM complete_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY company_name
    ORDER BY name, phone_number, email_address, favorite_color, title, company_domain,
             intent_signals, do_not_call, created_at NULLS FIRST, updated_at NULLS FIRST,
             country, company_revenue, company_employees, company_industry)
