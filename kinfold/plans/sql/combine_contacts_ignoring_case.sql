-- uses: staged_records
-- Each step numbers its links, unfolds them into their two sides and folds those by rank.
WITH records AS (
    SELECT * EXCLUDE (record_id),
           lower(rtrim(COLUMNS('^(.*name|.*_address|.*domain)$'), ' ')) AS 'folded_\1'
    FROM staged_records
), rapid AS (
    SELECT * REPLACE (min(created_at) OVER visitor AS created_at) FROM records
    WHERE feed = 'rapid' AND ip_address IS NOT NULL
    WINDOW visitor AS (PARTITION BY folded_name, folded_ip_address)
    QUALIFY updated_at = max(updated_at) OVER visitor
), first_links AS (
    SELECT row_number() OVER () AS link, [l, r] AS sides
    FROM rapid AS l FULL JOIN (FROM records WHERE feed = 'crm') AS r
      ON l.folded_email_address = r.folded_email_address
     AND (l.folded_name = r.folded_name OR 'n/a' IN (l.folded_name, r.folded_name))
     AND (l.folded_company_name = r.folded_company_name
          OR l.folded_company_domain = r.folded_company_domain)
), first_step AS (
    SELECT arg_min(COLUMNS(* EXCLUDE (link, rank, created_at, updated_at)), rank),
           min(created_at) AS created_at, max(updated_at) AS updated_at
    FROM (SELECT link, unnest([1, 2]) AS rank, unnest(sides, recursive := TRUE) FROM first_links)
    GROUP BY link
), second_links AS (
    SELECT row_number() OVER () AS link, [l, r] AS sides
    FROM (FROM records WHERE feed = 'acme') AS l FULL JOIN first_step AS r
      ON l.folded_email_address = r.folded_email_address
     AND (l.folded_name = r.folded_name OR 'n/a' IN (l.folded_name, r.folded_name))
     AND (l.folded_company_name = r.folded_company_name
          OR l.folded_company_domain = r.folded_company_domain)
), second_step AS (
    SELECT arg_min(COLUMNS(* EXCLUDE (link, rank, created_at, updated_at)), rank),
           min(created_at) AS created_at, max(updated_at) AS updated_at
    FROM (SELECT link, unnest([1, 2]) AS rank, unnest(sides, recursive := TRUE) FROM second_links)
    GROUP BY link
)
SELECT name, email_address, phone_number, country, favorite_color, title, company_name,
       company_domain, company_revenue, company_employees, company_industry, intent_signals,
       do_not_call, created_at, updated_at
FROM second_step
