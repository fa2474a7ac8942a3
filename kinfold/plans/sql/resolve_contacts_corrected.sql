-- uses: filled = fill_defaults(combine_contacts: corrected_with_signals)
-- uses: givers = donors(combine_contacts: corrected_with_signals)
WITH enriched AS (
    SELECT f.* REPLACE (
        coalesce(nullif(f.country, 'N/A'), g.country, 'N/A') AS country,
        coalesce(nullif(f.company_industry, 'N/A'), g.company_industry, 'N/A') AS company_industry,
        coalesce(nullif(f.company_employees, -1), g.company_employees, -1) AS company_employees,
        coalesce(nullif(f.company_revenue, -1), g.company_revenue, -1) AS company_revenue)
    FROM filled AS f LEFT JOIN givers AS g ON nullif(f.company_name, 'N/A') = g.company_name
), merged AS (
    SELECT * FROM enriched WHERE 'N/A' IN (name, phone_number)
    UNION ALL
    SELECT * REPLACE (min(created_at) OVER contact AS created_at) FROM enriched AS e
    WHERE 'N/A' NOT IN (name, phone_number)
    WINDOW contact AS (PARTITION BY name, phone_number)
    QUALIFY count(*) OVER contact = row_number() OVER (
        contact ORDER BY updated_at NULLS FIRST, email_address, favorite_color, title, company_name,
            company_domain, intent_signals, do_not_call, e.created_at NULLS FIRST, country,
            company_revenue, company_employees, company_industry)
)
SELECT row_number() OVER (
           ORDER BY name, phone_number, email_address, favorite_color, title, company_name,
                    company_domain, intent_signals, do_not_call, created_at NULLS FIRST,
                    updated_at NULLS FIRST, country, company_revenue, company_employees,
                    company_industry
       ) - 1 AS contact_id, *
FROM merged
