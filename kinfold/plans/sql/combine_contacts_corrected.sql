-- uses: opt_outs, staged = staged_records(missing_tokens: corrected_tokens)
-- Each step numbers its links, unfolds them into their two sides and folds those by rank, with
-- N/A ranked below every real value.
WITH sightings AS (
    SELECT * REPLACE (CASE WHEN do_not_call IS NOT NULL THEN record_id IN (FROM opt_outs) END
                      AS do_not_call)
    FROM staged WHERE feed = 'rapid'
), rapid AS (
    SELECT * FROM sightings WHERE ip_address IS NULL OR name = 'N/A'
    UNION ALL
    SELECT * REPLACE (min(created_at) OVER visitor AS created_at) FROM sightings AS s
    WHERE ip_address IS NOT NULL AND name <> 'N/A'
    WINDOW visitor AS (PARTITION BY name, ip_address)
    QUALIFY count(*) OVER visitor = row_number() OVER (
        visitor ORDER BY updated_at NULLS FIRST, phone_number NULLS FIRST,
            email_address NULLS FIRST, title NULLS FIRST, company_name NULLS FIRST,
            company_domain NULLS FIRST, intent_signals NULLS FIRST, do_not_call NULLS FIRST)
), first_links AS (
    SELECT row_number() OVER () AS link, [l, r] AS sides
    FROM rapid AS l FULL JOIN (FROM staged WHERE feed = 'crm') AS r
      ON l.email_address = r.email_address AND (l.name = r.name OR 'N/A' IN (l.name, r.name))
     AND (l.company_name = r.company_name OR l.company_domain = r.company_domain)
), first_step AS (
    SELECT arg_min(COLUMNS(* EXCLUDE (link, rank, created_at, updated_at)),
                   (COLUMNS(* EXCLUDE (link, rank, created_at, updated_at))::TEXT = 'N/A', rank)),
           min(created_at) AS created_at, max(updated_at) AS updated_at
    FROM (SELECT link, unnest([1, 2]) AS rank, unnest(sides, recursive := TRUE) FROM first_links)
    GROUP BY link
), second_links AS (
    SELECT row_number() OVER () AS link, [l, r] AS sides
    FROM (FROM staged WHERE feed = 'acme') AS l FULL JOIN first_step AS r
      ON l.email_address = r.email_address AND (l.name = r.name OR 'N/A' IN (l.name, r.name))
     AND (l.company_name = r.company_name OR l.company_domain = r.company_domain)
), second_step AS (
    SELECT arg_min(COLUMNS(* EXCLUDE (link, rank, created_at, updated_at)),
                   (COLUMNS(* EXCLUDE (link, rank, created_at, updated_at))::TEXT = 'N/A', rank)),
           min(created_at) AS created_at, max(updated_at) AS updated_at
    FROM (SELECT link, unnest([1, 2]) AS rank, unnest(sides, recursive := TRUE) FROM second_links)
    GROUP BY link
)
SELECT name, email_address, phone_number, country, favorite_color, title, company_name,
       company_domain, company_revenue, company_employees, company_industry, intent_signals,
       do_not_call, created_at, updated_at
FROM second_step
