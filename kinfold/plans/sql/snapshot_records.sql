-- uses: numbered_snapshots
SELECT * EXCLUDE (version_id) FROM numbered_snapshots
