-- Check report over the current row of each playlist (chosen as in the current-row
-- snapshot) instead of the whole load history.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY playlist_uri ORDER BY meta_change_timestamp DESC NULLS LAST, owner DESC NULLS LAST, streams DESC NULLS LAST, stream30s DESC NULLS LAST, dau DESC NULLS LAST, wau DESC NULLS LAST, mau DESC NULLS LAST, mau_previous_month DESC NULLS LAST, mau_both_months DESC NULLS LAST, users DESC NULLS LAST, skippers DESC NULLS LAST, owner_country DESC NULLS LAST, n_tracks DESC NULLS LAST, n_local_tracks DESC NULLS LAST, n_artists DESC NULLS LAST, n_albums DESC NULLS LAST, monthly_stream30s DESC NULLS LAST, monthly_owner_stream30s DESC NULLS LAST, tokens DESC NULLS LAST, genre_1 DESC NULLS LAST, genre_2 DESC NULLS LAST, genre_3 DESC NULLS LAST, mood_1 DESC NULLS LAST, mood_2 DESC NULLS LAST, mood_3 DESC NULLS LAST, meta_integration_identifier DESC NULLS LAST, premium_mau DESC NULLS LAST, premium_mau_previous_month DESC NULLS LAST) AS pick
    FROM playlist_summary
    WHERE playlist_uri IS NOT NULL
),
latest AS (
    SELECT playlist_uri, owner, streams, stream30s, dau, wau, mau, mau_previous_month, mau_both_months, users, skippers, owner_country, n_tracks, n_local_tracks, n_artists, n_albums, monthly_stream30s, monthly_owner_stream30s, tokens, genre_1, genre_2, genre_3, mood_1, mood_2, mood_3, meta_change_timestamp, meta_integration_identifier, premium_mau, premium_mau_previous_month FROM ranked WHERE pick = 1
),
src AS (
    SELECT row_number() OVER () AS rid, * FROM latest
),
wide AS (
    SELECT rid, playlist_uri, owner,
            streams::VARCHAR AS streams, stream30s::VARCHAR AS stream30s, dau::VARCHAR AS dau,
            wau::VARCHAR AS wau, mau::VARCHAR AS mau,
            mau_previous_month::VARCHAR AS mau_previous_month,
            mau_both_months::VARCHAR AS mau_both_months, users::VARCHAR AS users,
            skippers::VARCHAR AS skippers, owner_country, n_tracks::VARCHAR AS n_tracks,
            n_local_tracks::VARCHAR AS n_local_tracks, n_artists::VARCHAR AS n_artists,
            n_albums::VARCHAR AS n_albums, monthly_stream30s::VARCHAR AS monthly_stream30s,
            monthly_owner_stream30s::VARCHAR AS monthly_owner_stream30s
        FROM src
),
cells AS (
    SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        playlist_uri, owner, streams, stream30s, dau, wau, mau, mau_previous_month,
        mau_both_months, users, skippers, owner_country, n_tracks, n_local_tracks, n_artists,
        n_albums, monthly_stream30s, monthly_owner_stream30s
    ))
),
rules AS (
    SELECT DISTINCT
        *,
        regexp_extract(expression, '^\s*(<=|>=|<|>|=)\s*(\w+)\s*$', 1) AS op,
        regexp_extract(expression, '^\s*(<=|>=|<|>|=)\s*(\w+)\s*$', 2) AS other,
        regexp_extract(scope, '^\s*(\w+)\s*!=\s*''(.*)''\s*$', 1) AS scope_col,
        regexp_extract(scope, '^\s*(\w+)\s*!=\s*''(.*)''\s*$', 2) AS scope_val
    FROM quality_rules
),
checked AS (
    SELECT r.check_id, r.rule, r.min_value, r.max_value, r.op, c.rid, c.value,
        o.value AS other_value
    FROM rules r
    JOIN cells c ON c.column_name = r.column_name
    LEFT JOIN cells o ON o.rid = c.rid AND o.column_name = r.other
    LEFT JOIN cells s ON s.rid = c.rid AND s.column_name = r.scope_col
    WHERE r.scope IS NULL OR (s.value IS NOT NULL AND s.value <> r.scope_val)
),
failed AS (
    SELECT check_id, rid, value
    FROM checked
    WHERE CASE rule
        WHEN 'not_null' THEN value IS NULL
        WHEN 'length_between' THEN value IS NOT NULL
            AND (length(value) < min_value OR length(value) > max_value)
        WHEN 'values_between' THEN value IS NOT NULL
            AND (value::BIGINT < min_value OR value::BIGINT > max_value)
        WHEN 'expression' THEN NOT CASE op
            WHEN '<=' THEN value::BIGINT <= other_value::BIGINT
            WHEN '>=' THEN value::BIGINT >= other_value::BIGINT
            WHEN '<' THEN value::BIGINT < other_value::BIGINT
            WHEN '>' THEN value::BIGINT > other_value::BIGINT
            WHEN '=' THEN value::BIGINT = other_value::BIGINT
        END
        ELSE false
    END
),
row_failures AS (
    SELECT check_id, count(*) AS failures FROM failed GROUP BY check_id
),
unique_failures AS (
    SELECT check_id, count(*) AS failures
    FROM (
        SELECT check_id, value FROM checked
        WHERE rule = 'unique' AND value IS NOT NULL
        GROUP BY check_id, value HAVING count(*) > 1
    )
    GROUP BY check_id
)
SELECT
    r.check_id, r.column_name, r.rule, r.severity,
    coalesce(f.failures, u.failures, 0)::BIGINT AS failures,
    CASE WHEN coalesce(f.failures, u.failures, 0) = 0 THEN 'pass' ELSE r.severity END AS status
FROM rules r
LEFT JOIN row_failures f ON f.check_id = r.check_id AND r.rule <> 'unique'
LEFT JOIN unique_failures u ON u.check_id = r.check_id
ORDER BY r.check_id
