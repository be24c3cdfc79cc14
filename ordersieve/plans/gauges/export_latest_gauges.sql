-- An unreadable snapshot is only chosen if there is no other, and all its values are 0.
WITH chosen AS (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY monitor ORDER BY readable DESC, written_at DESC, snapshot_id DESC
    ) = 1
)
SELECT monitor, metric, value, if(readable, written_at, NULL) AS written_at
FROM chosen JOIN snapshot_values USING (snapshot_id)
