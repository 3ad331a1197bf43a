WITH latest AS (
    SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC) = 1
),
kinds AS (
    SELECT plant_section, incident_type, count(*) AS incident_count,
        coalesce(sum(duration_min) FILTER (duration_min > 0), 0)::BIGINT AS lost_min
    FROM latest LEFT JOIN machines USING (machine_id)
    GROUP BY plant_section, incident_type
)
SELECT *, (row_number() OVER by_cost)::INT AS rank_no,
    sum(lost_min) OVER by_cost / nullif(sum(lost_min) OVER (PARTITION BY plant_section), 0) AS cumulative_share
FROM kinds
WINDOW by_cost AS (PARTITION BY plant_section ORDER BY lost_min DESC, incident_type NULLS LAST)
