SELECT column_name, count(*) FILTER (cell IS NULL OR cell IN ('', 'nan')) AS n_missing, count(*) - n_missing AS n_values
FROM (SELECT COLUMNS(*)::VARCHAR FROM production_records)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
