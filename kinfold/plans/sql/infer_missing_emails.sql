-- uses: staged_records
WITH usable AS (
    SELECT *, lower(split_part(name, ' ', 1)) AS f, lower(split_part(name, ' ', 2)) AS l
    FROM staged_records
    WHERE company_domain IS NOT NULL AND regexp_full_match(name, '[A-Za-z]+ [A-Za-z]+')
), filled AS (
    SELECT *, unnest(range(6)) AS place,
           unnest(['first.last', 'flast', 'firstlast', 'first_last', 'last.first', 'first'])
               AS pattern,
           unnest([f || '.' || l, f[1] || l, f || l, f || '_' || l, l || '.' || f, f])
               || '@' || company_domain AS proposed_email
    FROM usable
), habits AS (
    SELECT company_domain, place, count(*) AS support FROM filled
    WHERE proposed_email = email_address GROUP BY company_domain, place
    QUALIFY 1 = row_number() OVER (PARTITION BY company_domain ORDER BY support DESC, place)
)
SELECT record_id, company_domain, pattern, support, proposed_email
FROM filled JOIN habits USING (company_domain, place)
WHERE feed = 'crm' AND email_address IS NULL AND support >= 3
