-- Stored documentation of the staged view: the staging contract's columns, positions, types
-- and descriptions.
SELECT DISTINCT column_name, ordinal, data_type, description AS comment
FROM contract_columns
WHERE model = 'staging'
