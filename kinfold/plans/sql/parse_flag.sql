-- uses: stage_rapid_feed
SELECT record_id, raw.do_not_call AS flag_text, staged.do_not_call
FROM rapid_feed AS raw JOIN stage_rapid_feed AS staged USING (record_id)
