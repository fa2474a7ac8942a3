-- uses: propagate_attributes
SELECT * FROM propagate_attributes
QUALIFY count(*) OVER (PARTITION BY name, phone_number) = row_number() OVER (
    PARTITION BY name, phone_number
    ORDER BY strftime(updated_at, '%m/%d/%y') NULLS FIRST, email_address, favorite_color, title,
             company_name, company_domain, intent_signals, do_not_call, created_at NULLS FIRST,
             updated_at NULLS FIRST, country, company_revenue, company_employees, company_industry)
