-- Header drift of arrived files: declared file columns (the source contract without the
-- meta_ columns) missing from a file's header, and header columns not declared. A leading
-- empty header field is a row-number column.
WITH header AS (
    SELECT file_name,
        list_transform(
            string_split(regexp_replace(line, '\r$', ''), chr(9)),
            lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS fields
    FROM landed_lines
    WHERE line_no = 1
),
names AS (
    SELECT file_name, CASE WHEN fields[1] = '' THEN fields[2:] ELSE fields END AS names
    FROM header
),
expected AS (
    SELECT DISTINCT column_name FROM contract_columns
    WHERE model = 'source' AND column_name NOT LIKE 'meta\_%' ESCAPE '\'
)
SELECT n.file_name, e.column_name, 'missing' AS problem
FROM names n CROSS JOIN expected e
WHERE NOT list_contains(n.names, e.column_name)
UNION ALL
SELECT n.file_name, u.column_name, 'extra' AS problem
FROM names n, unnest(n.names) AS u(column_name)
WHERE u.column_name NOT IN (SELECT column_name FROM expected)
