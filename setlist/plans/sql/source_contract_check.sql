-- Source table against its declared columns: contract columns missing from the table, table
-- columns absent from the contract, and columns whose type differs (types as Spark DDL names).
WITH actual AS (
    SELECT column_name,
        CASE data_type
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'bigint'
            WHEN 'INTEGER' THEN 'int'
            WHEN 'DOUBLE' THEN 'double'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type)
        END AS actual
    FROM information_schema.columns
    WHERE table_name = 'playlist_summary'
),
expected AS (
    SELECT DISTINCT column_name, data_type AS expected FROM contract_columns WHERE model = 'source'
)
SELECT coalesce(e.column_name, a.column_name) AS column_name, e.expected, a.actual,
    CASE WHEN a.column_name IS NULL THEN 'missing' WHEN e.column_name IS NULL THEN 'extra'
        ELSE 'type' END AS problem
FROM expected e
FULL OUTER JOIN actual a ON a.column_name = e.column_name
WHERE a.column_name IS NULL OR e.column_name IS NULL OR e.expected <> a.actual
