WITH uses AS (
    SELECT event_id, order_id, msg_offset, amount
    FROM archive
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY event_id, order_id ORDER BY msg_offset) = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) AS place FROM uses
)
SELECT
    event_id,
    count(*) AS order_count,
    any_value(order_id) FILTER (place = 1) AS kept_order_id,
    coalesce(round(sum(amount) FILTER (place > 1), 2), 0)::DOUBLE AS dropped_sales
FROM ranked
GROUP BY event_id
HAVING count(*) > 1
