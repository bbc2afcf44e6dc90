WITH publications AS (
    SELECT
        currency, quote_date,
        first(rate ORDER BY published_at, quote_id) AS first_rate,
        last(rate ORDER BY published_at, quote_id) AS final_rate,
        max(published_at) AS corrected_at
    FROM fx_quotes
    WHERE currency = 'RON' AND isfinite(rate) AND rate > 0
    GROUP BY ALL
)
SELECT
    p.*,
    count(*) AS line_count,
    round(sum(line_total / first_rate)::DECIMAL(38, 9), 2)::DOUBLE AS eur_at_first,
    round(sum(line_total / final_rate)::DECIMAL(38, 9), 2)::DOUBLE AS eur_at_final
FROM {clean_orders} l
ASOF JOIN publications p ON l.currency = p.currency AND fx_reference_date >= quote_date
WHERE status = 'completed' AND first_rate != final_rate
GROUP BY ALL
