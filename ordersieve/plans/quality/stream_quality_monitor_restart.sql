-- A crash and a restart leave no trace in the table.
SELECT group_no AS batch_id, COLUMNS('_count$')
FROM quality_counters
WHERE counted = 'topic batches'
