-- uses: ranked_user_versions
SELECT * EXCLUDE (changed_at, version_rank) FROM ranked_user_versions WHERE version_rank = 1
