-- Status of every arrived file: rejected for the first of a declared column missing from the
-- header, an unknown header column, a data line whose field count differs from the header's,
-- or an integer field (not a missing-value spelling) that is not a whole number; otherwise
-- loaded. data_rows counts the non-empty lines after the header.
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
cells AS (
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
    FROM cells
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
)
SELECT file_name, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS status,
    reason, data_rows::BIGINT AS data_rows
FROM graded
