-- uses: ranked_versions
SELECT * EXCLUDE (in_snapshot, place) FROM ranked_versions WHERE place = 1
