WITH products AS (
    SELECT
        country, sku,
        round(sum(amount_eur)::DECIMAL(38, 9), 2)::DOUBLE AS revenue_eur,
        sum(qty)::BIGINT AS units
    FROM {revenue_lines}
    WHERE trim(sku, ' ') != ''
    GROUP BY country, sku
)
SELECT
    p.country, sku,
    row_number() OVER (PARTITION BY p.country ORDER BY p.revenue_eur DESC, sku)::INTEGER
        AS product_rank,
    p.revenue_eur, units,
    p.revenue_eur / c.revenue_eur AS revenue_share
FROM products p
JOIN {country_category_revenue} c ON p.country IS NOT DISTINCT FROM c.country
QUALIFY product_rank <= 10
