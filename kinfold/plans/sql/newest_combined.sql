-- uses: combined = combine_contacts(raw_records: newest_records)
SELECT * FROM combined
