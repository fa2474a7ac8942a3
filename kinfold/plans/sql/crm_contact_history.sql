-- uses: staged_snapshots
WITH timeline AS (
    SELECT version_id, modified_at, row_number() OVER (ORDER BY modified_at, version_id) AS step
    FROM feed_versions WHERE feed = 'crm'
), states AS (
    SELECT email_address, step, {name: name, phone_number: phone_number, title: title,
                                 company_name: company_name} AS state
    FROM staged_snapshots JOIN timeline USING (version_id)
    WHERE feed = 'crm' AND email_address IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY email_address, step
        ORDER BY updated_at DESC, name DESC, phone_number DESC, title DESC, company_name DESC)
), turns AS (
    SELECT * FROM (SELECT DISTINCT email_address FROM states) CROSS JOIN timeline
    LEFT JOIN states USING (email_address, step)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY email_address ORDER BY step)
)
SELECT email_address, version_id, state.*, modified_at AS valid_from,
       lead(modified_at) OVER (PARTITION BY email_address ORDER BY step) AS valid_to
FROM turns QUALIFY state IS NOT NULL
