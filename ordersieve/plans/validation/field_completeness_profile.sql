WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (
        SELECT
            arrived_at::DATE AS arrival_date,
            fields.* EXCLUDE (event_time)
                REPLACE (unit_price + 0.0 AS unit_price, total_amount + 0.0 AS total_amount)
        FROM archive
    )
),
cells AS (
    SELECT *, field_name NOT IN ('quantity', 'unit_price', 'total_amount') AS is_text
    FROM texts UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE arrival_date)))
)
SELECT
    arrival_date::DATE AS arrival_date,
    field_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
    count(DISTINCT value) AS distinct_count,
    (max(length(value)) FILTER (is_text))::INTEGER AS max_length
FROM cells
GROUP BY ALL
