-- Tables that every plan's SQL may use. All timestamps are in UTC, without a zone.
WITH
decoded_messages AS MATERIALIZED (
    SELECT * REPLACE (arrived_at AT TIME ZONE 'UTC' AS arrived_at), try(decode(payload)) AS text
    FROM order_messages
),
-- Invalid UTF-8 is cut into whole characters, which are captured, and stumps, which become U+FFFD.
message_texts AS MATERIALIZED (
    SELECT * FROM decoded_messages WHERE text IS NOT NULL
    UNION ALL
    SELECT * REPLACE (
        decode(unhex(array_to_string(list_transform(
            regexp_extract_all(
                hex(payload),
                '([0-7].|(?:C[2-9A-F]|D.)[89AB].'
                    || '|(?:E0[AB]|ED[89]|E[1-9A-CEF][89AB]).[89AB].'
                    || '|(?:F0[9AB]|F[1-3][89AB]|F48).[89AB].[89AB].)'
                    || '|(?:E0[AB]|ED[89]|E[1-9A-CEF][89AB]).'
                    || '|(?:F0[9AB]|F[1-3][89AB]|F48).(?:[89AB].)?|..',
                1
            ),
            lambda whole: coalesce(nullif(whole, ''), 'EFBFBD')
        ), ''))) AS text
    )
    FROM decoded_messages
    WHERE text IS NULL
),
message_objects AS MATERIALIZED (
    SELECT *, if(try(json_type(text)) = 'OBJECT', text, NULL) AS doc FROM message_texts
),
topic_fields AS MATERIALIZED (
    SELECT
        msg_offset,
        batch_id,
        arrived_at,
        doc ->> 'event_id' AS event_id,
        doc ->> 'event_type' AS event_type,
        doc ->> 'order_id' AS order_id,
        doc ->> 'customer_id' AS customer_id,
        doc ->> 'product_id' AS product_id,
        doc ->> 'product_category' AS product_category,
        CASE WHEN json_type(doc, 'quantity') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'quantity' AS INTEGER) END AS quantity,
        CASE WHEN json_type(doc, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(doc ->> 'unit_price', 'NaN|[+-]?Infinity|[+-]INF')
            THEN try_cast(doc ->> 'unit_price' AS DOUBLE) END AS unit_price,
        CASE WHEN json_type(doc, 'total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(doc ->> 'total_amount', 'NaN|[+-]?Infinity|[+-]INF')
            THEN try_cast(doc ->> 'total_amount' AS DOUBLE) END AS total_amount,
        doc ->> 'payment_method' AS payment_method,
        doc ->> 'payment_status' AS payment_status,
        doc ->> 'shipping_city' AS shipping_city,
        doc ->> 'shipping_state' AS shipping_state,
        doc ->> 'event_timestamp' AS event_timestamp
    FROM message_objects
),
timed_orders AS MATERIALIZED (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            event_timestamp,
            '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'
        ) THEN try_cast(
            regexp_replace(event_timestamp, '^(.{19}[.\d]*)$', '\1Z') AS TIMESTAMPTZ
        ) AT TIME ZONE 'UTC' END AS event_time,
        try_cast(total_amount AS DECIMAL(38, 6)) AS amount
    FROM (
        SELECT 'archive' AS origin, * REPLACE (arrived_at AT TIME ZONE 'UTC' AS arrived_at)
        FROM order_events
        UNION ALL BY NAME
        SELECT 'topic' AS origin, * FROM topic_fields
    )
),
validated_orders AS NOT MATERIALIZED (
    SELECT
        *,
        event_id IS NULL OR order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
            OR product_category IS NULL OR quantity IS NULL OR unit_price IS NULL
            OR total_amount IS NULL OR payment_method IS NULL OR payment_status IS NULL
            OR shipping_city IS NULL OR shipping_state IS NULL OR event_time IS NULL
            AS missing_field,
        (quantity <= 0) IS TRUE AS bad_quantity,
        (unit_price <= 0) IS TRUE AS bad_unit_price,
        (total_amount <= 0) IS TRUE AS bad_total_amount,
        (payment_status NOT IN ('SUCCESS', 'FAILED')) IS TRUE AS bad_status,
        (event_time < arrived_at - INTERVAL 120 SECOND) IS TRUE AS delayed,
        concat_ws(
            ',',
            if(missing_field, 'missing_field', NULL),
            if(bad_quantity, 'bad_quantity', NULL),
            if(bad_unit_price, 'bad_unit_price', NULL),
            if(bad_total_amount, 'bad_total_amount', NULL),
            if(bad_status, 'bad_status', NULL)
        ) AS reasons,
        reasons = '' AS is_valid,
        struct_pack(
            event_id, event_type, order_id, customer_id, product_id, product_category, quantity,
            unit_price, total_amount, payment_method, payment_status, shipping_city,
            shipping_state, event_timestamp, event_time
        ) AS fields
    FROM timed_orders
),
archive AS (SELECT * FROM validated_orders WHERE origin = 'archive'),
topic AS (SELECT * FROM validated_orders WHERE origin = 'topic'),
clean_archive AS (
    SELECT * FROM archive WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) = 1
),
clean_topic AS (
    SELECT * FROM topic WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id, msg_offset) = 1
),
-- The clean archive, and then the topic's events that it lacks.
merged_orders AS (
    SELECT * FROM validated_orders WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY origin, msg_offset) = 1
),
-- The highest valid event time two or more deliveries earlier.
delivery_marks AS (
    SELECT
        batch_id,
        max(max(event_time) FILTER (is_valid)) OVER (
            ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
        ) AS mark
    FROM topic
    GROUP BY batch_id
),
valid_topic AS (
    SELECT
        *,
        mark - INTERVAL 2 MINUTE AS cutoff_time,
        (event_time <= cutoff_time) IS TRUE AS is_late
    FROM topic JOIN delivery_marks USING (batch_id)
    WHERE is_valid
),
on_time_clean_topic AS (
    SELECT * FROM valid_topic WHERE NOT is_late
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id, msg_offset) = 1
),
closed_minutes AS (
    SELECT
        date_trunc('minute', event_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        count(*) AS orders_count
    FROM on_time_clean_topic
    GROUP BY window_start
    HAVING window_end <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM valid_topic)
),
-- The quality counters of four kinds of groups; `group_no` is a batch id or an epoch second.
quality_counters AS NOT MATERIALIZED (
    SELECT
        counted,
        group_no,
        count(*) AS raw_record_count,
        count(DISTINCT event_id) AS unique_event_id_count,
        count(DISTINCT order_id) AS unique_order_id_count,
        count(*) - count(DISTINCT event_id) AS duplicate_events_count,
        count(*) FILTER (missing_field) AS bad_record_count,
        count(*) FILTER (bad_total_amount) AS invalid_total_amount_count,
        count(*) FILTER (bad_quantity) AS invalid_quantity_count,
        count(*) FILTER (bad_status) AS invalid_payment_status_count,
        count(*) FILTER (delayed) AS late_event_count
    FROM (
        SELECT 'topic batches' AS counted, batch_id AS group_no, * FROM topic
        UNION ALL
        SELECT 'topic windows', 5 * floor(epoch(arrived_at) / 5)::BIGINT, * FROM topic
        UNION ALL
        SELECT 'archived rows', batch_id, * FROM archive
        UNION ALL
        SELECT DISTINCT ON (msg_offset) 'archived messages', batch_id, * FROM archive
    )
    GROUP BY counted, group_no
),
snapshot_objects AS MATERIALIZED (
    SELECT DISTINCT
        snapshot_id,
        monitor,
        batch_id,
        written_at AT TIME ZONE 'UTC' AS written_at,
        if(try(json_type(body)) = 'OBJECT', body, NULL) AS doc
    FROM metric_snapshots
),
snapshots AS (
    SELECT
        *,
        doc IS NOT NULL AS readable,
        time_bucket(INTERVAL 5 SECOND, written_at + INTERVAL 4999999 MICROSECOND) AS tick_time,
        row_number() OVER (
            PARTITION BY monitor, tick_time ORDER BY written_at DESC, snapshot_id DESC
        ) = 1 AS seen
    FROM snapshot_objects
),
counter_names AS (
    SELECT unnest([
        'raw_record_count', 'unique_event_id_count', 'unique_order_id_count',
        'duplicate_events_count', 'bad_record_count', 'invalid_total_amount_count',
        'invalid_quantity_count', 'invalid_payment_status_count', 'late_event_count'
    ]) AS metric
),
snapshot_values AS (
    SELECT
        snapshot_id,
        metric,
        coalesce(CASE WHEN json_type(doc, metric) LIKE '%BIGINT'
            THEN try_cast(doc ->> metric AS BIGINT) END, 0) AS value
    FROM snapshots, counter_names
),
snapshot_counters AS (
    SELECT * FROM snapshot_values PIVOT (any_value(value) FOR metric IN (
        'raw_record_count', 'unique_event_id_count', 'unique_order_id_count',
        'duplicate_events_count', 'bad_record_count', 'invalid_total_amount_count',
        'invalid_quantity_count', 'invalid_payment_status_count', 'late_event_count'
    ))
),
usable_samples AS (
    SELECT DISTINCT monitor, metric, scraped_at AT TIME ZONE 'UTC' AS scraped_at, reading
    FROM gauge_samples
    WHERE isfinite(reading)
)
