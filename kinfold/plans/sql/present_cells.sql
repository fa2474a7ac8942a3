-- uses: normalize_missing
-- One row per raw cell that is not missing.
UNPIVOT normalize_missing ON COLUMNS(* EXCLUDE (feed, record_id))
INTO NAME column_name VALUE cell_text
