-- uses: staged_records
SELECT * FROM staged_records WHERE updated_at IS NULL OR updated_at < DATE '2024-10-01'
