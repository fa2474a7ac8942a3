-- uses: stage_acme_feed
SELECT company_name, arg_min(COLUMNS('country|industry'), rank),
       arg_min(nullif(COLUMNS('employees|revenue'), -1), rank),
       count(*) AS contact_rows, max(updated_at) AS last_updated
FROM (SELECT *, row_number() OVER (ORDER BY updated_at DESC NULLS LAST, record_id DESC) AS rank
      FROM stage_acme_feed)
WHERE company_name IS NOT NULL GROUP BY company_name
