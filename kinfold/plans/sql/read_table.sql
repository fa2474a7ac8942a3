-- uses: staged_records
SELECT * FROM staged_records
