-- Each distinct raw row that is clean, as `line`, with each proposed rule that matches it.
WITH operands AS (
    WITH orders_raw AS (
        SELECT
            *, operand AS customer_id, operand AS order_ts, operand AS qty, operand AS unit_price,
            operand AS fx_reference_date, '' AS status, '' AS category
        FROM rule_proposals
    )
    SELECT
        rule_id, proposal_id, decision, column_name, test_kind, operand,
        customer, ordered_at, units, price, fx_date
    FROM {judged_rows}
),
lines AS (
    WITH orders_raw AS (SELECT DISTINCT *, o AS line FROM orders_raw o)
    SELECT * FROM {judged_rows} WHERE reason IS NULL
),
cells AS (
    SELECT line, customer, ordered_at, units, price, fx_date, column_name, raw_text
    FROM lines UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (
        order_id, customer_id, customer_email, order_ts, status, channel, sku, product_name,
        category, qty, unit_price, currency, country, fx_reference_date
    ))
)
SELECT line, rule_id, proposal_id, decision
FROM cells c JOIN operands r USING (column_name)
WHERE CASE test_kind
    WHEN 'equals' THEN raw_text = operand
    WHEN 'contains' THEN contains(raw_text, operand)
    WHEN 'missing' THEN coalesce(trim(raw_text, ' '), '') = ''
    WHEN 'unreadable' THEN raw_text IS NOT NULL AND CASE column_name
        WHEN 'customer_id' THEN c.customer IS NULL
        WHEN 'order_ts' THEN c.ordered_at IS NULL
        WHEN 'qty' THEN c.units IS NULL
        WHEN 'unit_price' THEN c.price IS NULL
        WHEN 'fx_reference_date' THEN c.fx_date IS NULL
    END
    WHEN 'below' THEN CASE column_name
        WHEN 'customer_id' THEN c.customer < r.customer
        WHEN 'order_ts' THEN c.ordered_at < r.ordered_at
        WHEN 'qty' THEN c.units < r.units
        WHEN 'unit_price' THEN c.price < r.price
        WHEN 'fx_reference_date' THEN c.fx_date < r.fx_date
    END
    WHEN 'above' THEN CASE column_name
        WHEN 'customer_id' THEN c.customer > r.customer
        WHEN 'order_ts' THEN c.ordered_at > r.ordered_at
        WHEN 'qty' THEN c.units > r.units
        WHEN 'unit_price' THEN c.price > r.price
        WHEN 'fx_reference_date' THEN c.fx_date > r.fx_date
    END
END
