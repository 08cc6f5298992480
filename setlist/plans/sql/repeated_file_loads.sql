-- Files appended more than once: distinct load times, first and last, and all their rows.
SELECT meta_integration_identifier,
    count(DISTINCT meta_change_timestamp)::BIGINT AS loads,
    min(meta_change_timestamp) AS first_loaded_at,
    max(meta_change_timestamp) AS last_loaded_at,
    count(*)::BIGINT AS rows
FROM playlist_summary
GROUP BY meta_integration_identifier
HAVING count(DISTINCT meta_change_timestamp) > 1
