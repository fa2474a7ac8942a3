-- uses: combine_contacts
SELECT row_number() OVER (
           ORDER BY name, phone_number NULLS FIRST, email_address NULLS FIRST,
                    favorite_color NULLS FIRST, title NULLS FIRST, company_name NULLS FIRST,
                    company_domain NULLS FIRST, intent_signals NULLS FIRST, do_not_call NULLS FIRST,
                    created_at NULLS FIRST, updated_at NULLS FIRST, country NULLS FIRST,
                    company_revenue NULLS FIRST, company_employees NULLS FIRST,
                    company_industry NULLS FIRST
       ) - 1 AS position, *
FROM combine_contacts
