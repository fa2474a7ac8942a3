-- uses: numbered_snapshots, newest_versions
SELECT * EXCLUDE (version_id)
FROM numbered_snapshots SEMI JOIN newest_versions USING (feed, version_id)
