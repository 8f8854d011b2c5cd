-- uses: trace_origin
SELECT * EXCLUDE (is_direct, is_inherited) FROM trace_origin
