-- uses: stage_acme_feed, stage_crm_feed, keep_latest
-- Each step numbers its links, unfolds them into their two sides and folds those by rank.
WITH first_links AS (
    SELECT row_number() OVER () AS link, [l, r] AS sides
    FROM stage_acme_feed AS l FULL JOIN keep_latest AS r
      ON nullif(l.name, 'N/A') = r.name
     AND (l.email_address = r.email_address OR nullif(l.phone_number, 'N/A') = r.phone_number)
), first_step AS (
    SELECT arg_min(COLUMNS(* EXCLUDE (link, rank, created_at, updated_at)), rank),
           min(created_at) AS created_at, max(updated_at) AS updated_at
    FROM (SELECT link, unnest([1, 2]) AS rank, unnest(sides, recursive := TRUE) FROM first_links)
    GROUP BY link
), second_links AS (
    SELECT row_number() OVER () AS link, [l, r] AS sides
    FROM stage_crm_feed AS l FULL JOIN first_step AS r
      ON nullif(l.name, 'N/A') = r.name
     AND (l.email_address = r.email_address OR nullif(l.phone_number, 'N/A') = r.phone_number)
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
