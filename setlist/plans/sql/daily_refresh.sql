-- Daily build report: the check report over the source history plus the rows of the
-- loadable arrived files, with published true when no error-level check fails.
WITH parsed AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text,
        list_transform(
            regexp_extract_all(regexp_replace(line, '\r$', '') || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1),
            lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS fields
    FROM landed_lines
),
header AS (
    SELECT file_name, fields AS header FROM parsed WHERE line_no = 1
),
data AS (
    SELECT p.file_name, p.line_no, p.fields, h.header
    FROM parsed p JOIN header h USING (file_name)
    WHERE p.line_no > 1 AND p.text <> ''
),
declared AS (
    SELECT DISTINCT column_name, data_type FROM contract_columns
    WHERE model = 'source' AND column_name NOT LIKE 'meta\_%' ESCAPE '\'
),
expected AS (
    SELECT list(column_name) AS cols,
        list(column_name) FILTER (WHERE data_type = 'bigint') AS ints
    FROM declared
),
integer_cells AS (
    SELECT d.file_name, d.line_no, len(d.fields) <> len(d.header) AS bad_count,
        u.c AS column_name,
        CASE WHEN list_position(d.header, u.c) BETWEEN 1 AND len(d.fields)
            AND d.fields[list_position(d.header, u.c)] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN d.fields[list_position(d.header, u.c)] END AS value
    FROM data d, expected e, unnest(e.ints) AS u(c)
),
line_flags AS (
    SELECT file_name, line_no, bool_or(bad_count) AS bad_count,
        bool_or(value IS NOT NULL AND (
            NOT regexp_full_match(value, '[+-]?[0-9]+(\.0)?')
            OR TRY_CAST(regexp_extract(value, '^([+-]?[0-9]+)', 1) AS BIGINT) IS NULL
        )) AS bad_int
    FROM integer_cells
    GROUP BY file_name, line_no
),
files AS (
    SELECT h.file_name,
        CASE WHEN h.header[1] = '' THEN h.header[2:] ELSE h.header END AS names,
        count(l.line_no) AS data_rows,
        coalesce(bool_or(l.bad_count), false) AS bad_count,
        coalesce(bool_or(l.bad_int), false) AS bad_int
    FROM header h LEFT JOIN line_flags l USING (file_name)
    GROUP BY h.file_name, h.header
),
graded AS (
    SELECT f.file_name, f.data_rows,
        CASE
            WHEN len(list_filter(e.cols, lambda c: NOT list_contains(f.names, c))) > 0 THEN 'missing_column'
            WHEN len(list_filter(f.names, lambda c: NOT list_contains(e.cols, c))) > 0 THEN 'unknown_column'
            WHEN f.bad_count THEN 'field_count'
            WHEN f.bad_int THEN 'bad_integer'
        END AS reason
    FROM files f, expected e
),
text_rows AS (
    SELECT file_name, line_no,
    CASE WHEN list_position(header, 'playlist_uri') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'playlist_uri')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'playlist_uri')] END AS playlist_uri,
    CASE WHEN list_position(header, 'owner') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'owner')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'owner')] END AS owner,
    CASE WHEN list_position(header, 'streams') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'streams')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'streams')] END AS streams,
    CASE WHEN list_position(header, 'stream30s') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'stream30s')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'stream30s')] END AS stream30s,
    CASE WHEN list_position(header, 'dau') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'dau')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'dau')] END AS dau,
    CASE WHEN list_position(header, 'wau') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'wau')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'wau')] END AS wau,
    CASE WHEN list_position(header, 'mau') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'mau')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'mau')] END AS mau,
    CASE WHEN list_position(header, 'mau_previous_month') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'mau_previous_month')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'mau_previous_month')] END AS mau_previous_month,
    CASE WHEN list_position(header, 'mau_both_months') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'mau_both_months')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'mau_both_months')] END AS mau_both_months,
    CASE WHEN list_position(header, 'users') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'users')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'users')] END AS users,
    CASE WHEN list_position(header, 'skippers') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'skippers')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'skippers')] END AS skippers,
    CASE WHEN list_position(header, 'owner_country') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'owner_country')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'owner_country')] END AS owner_country,
    CASE WHEN list_position(header, 'n_tracks') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'n_tracks')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'n_tracks')] END AS n_tracks,
    CASE WHEN list_position(header, 'n_local_tracks') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'n_local_tracks')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'n_local_tracks')] END AS n_local_tracks,
    CASE WHEN list_position(header, 'n_artists') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'n_artists')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'n_artists')] END AS n_artists,
    CASE WHEN list_position(header, 'n_albums') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'n_albums')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'n_albums')] END AS n_albums,
    CASE WHEN list_position(header, 'monthly_stream30s') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'monthly_stream30s')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'monthly_stream30s')] END AS monthly_stream30s,
    CASE WHEN list_position(header, 'monthly_owner_stream30s') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'monthly_owner_stream30s')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'monthly_owner_stream30s')] END AS monthly_owner_stream30s,
    CASE WHEN list_position(header, 'tokens') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'tokens')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'tokens')] END AS tokens,
    CASE WHEN list_position(header, 'genre_1') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'genre_1')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'genre_1')] END AS genre_1,
    CASE WHEN list_position(header, 'genre_2') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'genre_2')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'genre_2')] END AS genre_2,
    CASE WHEN list_position(header, 'genre_3') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'genre_3')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'genre_3')] END AS genre_3,
    CASE WHEN list_position(header, 'mood_1') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'mood_1')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'mood_1')] END AS mood_1,
    CASE WHEN list_position(header, 'mood_2') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'mood_2')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'mood_2')] END AS mood_2,
    CASE WHEN list_position(header, 'mood_3') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'mood_3')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'mood_3')] END AS mood_3,
    CASE WHEN list_position(header, 'premium_mau') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'premium_mau')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'premium_mau')] END AS premium_mau,
    CASE WHEN list_position(header, 'premium_mau_previous_month') BETWEEN 1 AND len(fields) AND fields[list_position(header, 'premium_mau_previous_month')] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[list_position(header, 'premium_mau_previous_month')] END AS premium_mau_previous_month
    FROM data
),
landed_rows AS (
    SELECT
        playlist_uri,
        owner,
        TRY_CAST(regexp_extract(streams, '^([+-]?[0-9]+)', 1) AS BIGINT) AS streams,
        TRY_CAST(regexp_extract(stream30s, '^([+-]?[0-9]+)', 1) AS BIGINT) AS stream30s,
        TRY_CAST(regexp_extract(dau, '^([+-]?[0-9]+)', 1) AS BIGINT) AS dau,
        TRY_CAST(regexp_extract(wau, '^([+-]?[0-9]+)', 1) AS BIGINT) AS wau,
        TRY_CAST(regexp_extract(mau, '^([+-]?[0-9]+)', 1) AS BIGINT) AS mau,
        TRY_CAST(regexp_extract(mau_previous_month, '^([+-]?[0-9]+)', 1) AS BIGINT) AS mau_previous_month,
        TRY_CAST(regexp_extract(mau_both_months, '^([+-]?[0-9]+)', 1) AS BIGINT) AS mau_both_months,
        TRY_CAST(regexp_extract(users, '^([+-]?[0-9]+)', 1) AS BIGINT) AS users,
        TRY_CAST(regexp_extract(skippers, '^([+-]?[0-9]+)', 1) AS BIGINT) AS skippers,
        owner_country,
        TRY_CAST(regexp_extract(n_tracks, '^([+-]?[0-9]+)', 1) AS BIGINT) AS n_tracks,
        TRY_CAST(regexp_extract(n_local_tracks, '^([+-]?[0-9]+)', 1) AS BIGINT) AS n_local_tracks,
        TRY_CAST(regexp_extract(n_artists, '^([+-]?[0-9]+)', 1) AS BIGINT) AS n_artists,
        TRY_CAST(regexp_extract(n_albums, '^([+-]?[0-9]+)', 1) AS BIGINT) AS n_albums,
        TRY_CAST(regexp_extract(monthly_stream30s, '^([+-]?[0-9]+)', 1) AS BIGINT) AS monthly_stream30s,
        TRY_CAST(regexp_extract(monthly_owner_stream30s, '^([+-]?[0-9]+)', 1) AS BIGINT) AS monthly_owner_stream30s
    FROM text_rows
    WHERE file_name IN (SELECT file_name FROM graded WHERE reason IS NULL)
),
checked_rows AS (
    SELECT playlist_uri, owner, streams, stream30s, dau, wau, mau, mau_previous_month, mau_both_months, users, skippers, owner_country, n_tracks, n_local_tracks, n_artists, n_albums, monthly_stream30s, monthly_owner_stream30s FROM playlist_summary
    UNION ALL
    SELECT * FROM landed_rows
),
src AS (
    SELECT row_number() OVER () AS rid, * FROM checked_rows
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
),
report AS (
SELECT
    r.check_id, r.column_name, r.rule, r.severity,
    coalesce(f.failures, u.failures, 0)::BIGINT AS failures,
    CASE WHEN coalesce(f.failures, u.failures, 0) = 0 THEN 'pass' ELSE r.severity END AS status
FROM rules r
LEFT JOIN row_failures f ON f.check_id = r.check_id AND r.rule <> 'unique'
LEFT JOIN unique_failures u ON u.check_id = r.check_id
)
SELECT *, bool_and(NOT (severity = 'error' AND failures > 0)) OVER () AS published
FROM report
