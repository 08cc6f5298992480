-- Check failures per load: the configured rules evaluated separately over the rows of each
-- (file, load time) pair; every load gets a row for every rule, zero failures included.
WITH src AS (
    SELECT row_number() OVER () AS rid, * FROM playlist_summary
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
loads AS (
    SELECT DISTINCT meta_integration_identifier, meta_change_timestamp FROM src
),
row_failures AS (
    SELECT s.meta_integration_identifier, s.meta_change_timestamp, f.check_id,
        count(*) AS failures
    FROM failed f JOIN src s USING (rid)
    GROUP BY ALL
),
unique_failures AS (
    SELECT meta_integration_identifier, meta_change_timestamp, check_id, count(*) AS failures
    FROM (
        SELECT s.meta_integration_identifier, s.meta_change_timestamp, c.check_id, c.value
        FROM checked c JOIN src s USING (rid)
        WHERE c.rule = 'unique' AND c.value IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1
    )
    GROUP BY ALL
)
SELECT
    l.meta_integration_identifier, l.meta_change_timestamp, r.check_id,
    coalesce(f.failures, u.failures, 0)::BIGINT AS failures,
    CASE WHEN coalesce(f.failures, u.failures, 0) = 0 THEN 'pass' ELSE r.severity END AS status
FROM loads l
CROSS JOIN rules r
LEFT JOIN row_failures f
    ON f.check_id = r.check_id AND r.rule <> 'unique'
    AND f.meta_integration_identifier = l.meta_integration_identifier
    AND f.meta_change_timestamp = l.meta_change_timestamp
LEFT JOIN unique_failures u
    ON u.check_id = r.check_id
    AND u.meta_integration_identifier = l.meta_integration_identifier
    AND u.meta_change_timestamp = l.meta_change_timestamp
