-- uses: staged_snapshots, newest_versions
SELECT * FROM staged_snapshots SEMI JOIN newest_versions USING (feed, version_id)
