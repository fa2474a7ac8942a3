-- uses: golden_records
SELECT root_feed AS feed, root_id AS record_id, * FROM golden_records
