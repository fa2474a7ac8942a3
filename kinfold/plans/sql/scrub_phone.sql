-- uses: staged_records
SELECT feed, record_id, phone_number FROM staged_records
