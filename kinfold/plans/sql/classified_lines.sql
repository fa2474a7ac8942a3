-- uses: feed_columns
WITH lines AS (SELECT DISTINCT * FROM csv_lines)
SELECT l.file_id, l.line_no, l.feed, l.line_text, names,
       regexp_extract_all(',' || l.line_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS cells,
       CASE WHEN (regexp_replace(h.line_text, '^\x{FEFF}', '') = array_to_string(names, ','))
                 IS NOT TRUE THEN 'bad_header'
            WHEN NOT regexp_full_match(',' || l.line_text, '(,("([^"]|"")*"|[^",]*))*')
                 THEN 'bad_quoting'
            WHEN len(cells) > len(names) THEN 'extra_cells'
       END AS reason
FROM lines AS l
LEFT JOIN (FROM lines WHERE line_no = 1) AS h ON h.file_id = l.file_id
LEFT JOIN feed_columns ON feed_columns.feed = l.feed
WHERE l.line_no > 1 AND l.line_text <> ''
