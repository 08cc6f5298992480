-- One row per (numeric column, source row) whose value is strictly above that column's
-- limit, the value at rank ceil(0.99 n) of its n non-NULL values.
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
)
SELECT x.column_name, x.playlist_uri, x.value, l.q_limit, x.meta_integration_identifier,
    x.meta_change_timestamp
FROM cells x JOIN lim l USING (column_name)
WHERE x.value > l.q_limit
