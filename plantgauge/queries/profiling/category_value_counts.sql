WITH counts AS (
    SELECT 'product_type' AS column_name, product_type AS category, count(*) AS n_rows
    FROM sensor_readings
    GROUP BY product_type
    UNION ALL
    SELECT 'shift', shift, count(*) FROM production_records GROUP BY shift
)
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category)::INT AS rank_no
FROM counts
WHERE category IS NOT NULL
