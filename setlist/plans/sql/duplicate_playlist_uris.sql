-- Playlist keys found in more than one source row: rows and distinct loads.
SELECT playlist_uri, count(*)::BIGINT AS occurrences,
    count(DISTINCT (meta_integration_identifier, meta_change_timestamp))::BIGINT AS loads
FROM playlist_summary
WHERE playlist_uri IS NOT NULL
GROUP BY playlist_uri
HAVING count(*) > 1
