SELECT
    make_timestamp(group_no * 1000000) AS window_start,
    window_start + INTERVAL 5 SECOND AS window_end,
    COLUMNS('_count$')
FROM quality_counters
WHERE counted = 'topic windows'
