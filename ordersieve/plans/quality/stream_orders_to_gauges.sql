SELECT
    metric,
    coalesce(arg_max(value, group_no), 0) AS latest_value,
    coalesce(max(value), 0) AS peak_value,
    coalesce(sum(value), 0)::BIGINT AS total_value
FROM counter_names
LEFT JOIN (
    SELECT * FROM quality_counters UNPIVOT (value FOR metric IN (COLUMNS('_count$')))
    WHERE counted = 'archived rows'
) USING (metric)
GROUP BY metric
