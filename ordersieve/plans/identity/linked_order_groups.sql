WITH RECURSIVE uses AS (
    SELECT DISTINCT event_id, order_id FROM order_events WHERE event_id <> '' AND order_id <> ''
),
links AS (
    SELECT DISTINCT one.order_id, other.order_id AS linked
    FROM uses AS one JOIN uses AS other USING (event_id)
    WHERE one.order_id <> other.order_id
),
reachable AS (
    SELECT order_id, linked FROM links
    UNION
    SELECT reachable.order_id, links.linked
    FROM reachable JOIN links ON links.order_id = reachable.linked
),
members AS (SELECT order_id, min(linked) AS group_id FROM reachable GROUP BY order_id),
sizes AS (
    SELECT
        group_id,
        count(DISTINCT order_id) AS group_orders,
        count(DISTINCT event_id) AS group_events
    FROM members JOIN uses USING (order_id)
    GROUP BY group_id
)
SELECT order_id, group_id, group_orders, group_events FROM members JOIN sizes USING (group_id)
