-- uses: classified_lines
SELECT file_id, line_no, feed, reason, line_text FROM classified_lines WHERE reason IS NOT NULL
