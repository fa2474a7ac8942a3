-- uses: raw_records, missing_tokens
SELECT feed, record_id,
       CASE WHEN NOT list_contains(tokens, COLUMNS(raw_records.* EXCLUDE (feed, record_id)))
            THEN COLUMNS(raw_records.* EXCLUDE (feed, record_id)) END
FROM raw_records, missing_tokens
