-- uses: read_feed
SELECT feed, row_number() OVER (ORDER BY file_id, line_no) AS record_id,
       * EXCLUDE (feed, file_id, line_no)
FROM read_feed
