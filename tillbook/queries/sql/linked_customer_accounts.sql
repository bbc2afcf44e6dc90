WITH RECURSIVE used AS (
    SELECT DISTINCT customer_id, nullif(lower(trim(customer_email, ' ')), '') AS address
    FROM {clean_orders}
    WHERE customer_id IS NOT NULL
),
spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY address) AS hub
    FROM used
    WHERE address IS NOT NULL
),
links (a, b) AS (SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM used
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
)
SELECT
    customer_id, group_id,
    count(*) OVER members AS group_size,
    round(coalesce(sum(total_spend_eur) OVER members, 0), 2) AS group_spend_eur
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
LEFT JOIN {customer_spend_eur} USING (customer_id)
WINDOW members AS (PARTITION BY group_id)
