-- Per numeric staged column: its non-NULL rows, the value at rank ceil(0.99 n) as the limit,
-- and the rows strictly above it.
WITH cells AS (
    SELECT * FROM (
        SELECT row_number() OVER () AS rid, playlist_uri, meta_integration_identifier,
            meta_change_timestamp, streams, stream30s, dau, wau, mau, mau_previous_month, mau_both_months, users, skippers, n_tracks, n_local_tracks, n_artists, n_albums, monthly_stream30s, monthly_owner_stream30s
        FROM playlist_summary
    ) UNPIVOT (value FOR column_name IN (streams, stream30s, dau, wau, mau, mau_previous_month, mau_both_months, users, skippers, n_tracks, n_local_tracks, n_artists, n_albums, monthly_stream30s, monthly_owner_stream30s))
),
ranked AS (
    SELECT column_name, value,
        row_number() OVER (PARTITION BY column_name ORDER BY value) AS r,
        count(*) OVER (PARTITION BY column_name) AS n
    FROM cells
),
lim AS (
    SELECT column_name, n, value AS q_limit FROM ranked WHERE r = greatest(ceil(0.99 * n), 1)
),
columns AS (SELECT unnest(['streams', 'stream30s', 'dau', 'wau', 'mau', 'mau_previous_month', 'mau_both_months', 'users', 'skippers', 'n_tracks', 'n_local_tracks', 'n_artists', 'n_albums', 'monthly_stream30s', 'monthly_owner_stream30s']) AS column_name)
SELECT c.column_name, coalesce(l.n, 0)::BIGINT AS non_null_rows, l.q_limit,
    (SELECT count(*) FROM cells x WHERE x.column_name = c.column_name AND x.value > l.q_limit)::BIGINT
        AS above_limit
FROM columns c LEFT JOIN lim l USING (column_name)
