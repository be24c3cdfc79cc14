SELECT group_no AS batch_id, COLUMNS('_count$')
FROM quality_counters
WHERE counted = 'archived messages'
