-- Stored documentation of the source table: every table column at its position, with the
-- declared type and description of the source contract.
SELECT c.column_name, c.ordinal_position::BIGINT AS ordinal, k.data_type, k.description AS comment
FROM information_schema.columns c
LEFT JOIN (
    SELECT DISTINCT column_name, data_type, description FROM contract_columns
    WHERE model = 'source'
) k USING (column_name)
WHERE c.table_name = 'playlist_summary'
