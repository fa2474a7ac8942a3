-- uses: numbered_snapshots, staged = staged_records(raw_records: snapshot_records)
SELECT staged.feed, version_id, staged.* EXCLUDE (feed, record_id)
FROM staged JOIN numbered_snapshots USING (record_id)
