-- uses: feed_columns, raw_records, present_cells
WITH counts AS (SELECT feed, column_name, cell_text, count(*) AS n FROM present_cells GROUP BY ALL)
SELECT feed, column_name, coalesce(any_value(total), 0) AS row_count,
       CAST(row_count - coalesce(sum(n), 0) AS BIGINT) AS missing_count,
       count(cell_text) AS distinct_count,
       CAST(max(length(cell_text)) AS INTEGER) AS max_length,
       first(cell_text ORDER BY n DESC, cell_text) AS top_value,
       coalesce(max(n), 0) AS top_count
FROM (SELECT feed, unnest(names) AS column_name FROM feed_columns)
LEFT JOIN (SELECT feed, count(*) AS total FROM raw_records GROUP BY feed) USING (feed)
LEFT JOIN counts USING (feed, column_name)
GROUP BY feed, column_name
