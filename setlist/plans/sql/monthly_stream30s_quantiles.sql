-- Bucket boundaries of monthly_stream30s: the minimum, the values at rank ceil(i n / 10)
-- for i = 1..9, and the maximum.
WITH ranked AS (
    SELECT monthly_stream30s AS v,
        row_number() OVER (ORDER BY monthly_stream30s) AS r,
        count(*) OVER () AS n
    FROM playlist_summary
    WHERE monthly_stream30s IS NOT NULL
),
buckets AS (SELECT unnest(range(0, 11)) AS i)
SELECT b.i::BIGINT AS bucket_index,
    CASE
        WHEN b.i = 0 THEN (SELECT min(v) FROM ranked)
        WHEN b.i = 10 THEN (SELECT max(v) FROM ranked)
        ELSE (SELECT v FROM ranked WHERE r = greatest(ceil(b.i / 10 * n), 1))
    END AS boundary
FROM buckets b
