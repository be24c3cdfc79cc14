WITH marked AS (
    SELECT
        *,
        batch_id < lag(batch_id) OVER (PARTITION BY monitor ORDER BY written_at, snapshot_id)
            AS restarted
    FROM snapshots
),
runs AS (
    SELECT
        *,
        1 + count(*) FILTER (restarted) OVER (PARTITION BY monitor ORDER BY written_at, snapshot_id)
            AS run_no
    FROM marked
)
SELECT monitor, run_no, batch_id, written_at, COLUMNS('_count$')
FROM runs JOIN snapshot_counters USING (snapshot_id)
WHERE readable
QUALIFY row_number() OVER (
    PARTITION BY monitor, run_no, batch_id ORDER BY written_at DESC, snapshot_id DESC
) = 1
