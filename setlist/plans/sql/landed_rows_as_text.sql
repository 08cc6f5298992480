-- Arrived data lines as named text fields: lines split on tabs outside double quotes
-- ("" is a quote inside a quoted field), a trailing carriage return dropped, bound to the
-- declared file columns by header name; missing-value spellings are NULL, as are columns
-- absent from the header or past the end of a short line.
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
)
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
