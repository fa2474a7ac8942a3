-- uses: cluster_contacts, staged_records, opt_outs
WITH members AS (
    SELECT *, row_number() OVER (
        ORDER BY updated_at DESC NULLS LAST, list_position(['acme', 'rapid', 'crm'], feed),
                 record_id DESC) AS rank
    FROM cluster_contacts JOIN staged_records USING (feed, record_id)
)
SELECT root_feed, root_id, count(*) AS records, bool_or(feed = 'crm') AS in_crm,
       arg_min(nullif(COLUMNS('name|email|phone|title|domain|country'), 'N/A'), rank),
       arg_min(favorite_color, rank) AS favorite_color,
       bool_or(feed = 'rapid' AND record_id IN (FROM opt_outs)) AS do_not_call,
       min(created_at) AS created_at, max(updated_at) AS updated_at
FROM members GROUP BY root_feed, root_id
