WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, to_json(fields) AS doc FROM archive
),
fired AS (
    SELECT rule_set, rule_name, row_no
    FROM (SELECT *, doc ->> field_name AS value FROM numbered, quality_rules)
    WHERE list_contains(json_keys(doc), field_name) AND CASE kind
        WHEN 'required' THEN value IS NULL
        WHEN 'positive' THEN field_name IN ('quantity', 'unit_price', 'total_amount')
            AND try_cast(value AS DOUBLE) <= 0
        WHEN 'one_of' THEN
            field_name NOT IN ('quantity', 'unit_price', 'total_amount', 'event_time')
            AND value IS NOT NULL AND list_contains(allowed, value) IS NOT TRUE
    END
)
SELECT
    rule_set,
    rule_name,
    (SELECT count(*) FROM order_events) AS checked_rows,
    (
        SELECT count(DISTINCT row_no) FROM fired
        WHERE fired.rule_set = rules.rule_set AND fired.rule_name = rules.rule_name
    ) AS violations,
    (
        SELECT count(DISTINCT row_no) FROM fired WHERE fired.rule_set = rules.rule_set
    ) AS set_violations
FROM (SELECT DISTINCT rule_set, rule_name FROM quality_rules) AS rules
