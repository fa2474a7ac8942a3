-- uses: combine_contacts
SELECT coalesce(COLUMNS('name|email|phone|country|color|title|domain'), 'N/A'),
       coalesce(COLUMNS('revenue|employees'), -1),
       coalesce(company_industry, 'N/A') AS company_industry,
       coalesce(intent_signals, '"[]"') AS intent_signals,
       coalesce(do_not_call, FALSE) AS do_not_call,
       created_at, updated_at
FROM combine_contacts
