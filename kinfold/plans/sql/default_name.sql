-- uses: staged_records
SELECT feed, record_id, name FROM staged_records
