WITH rates AS {build_fx_rates},
standing AS (
    SELECT country, sum(amount_eur::DECIMAL(38, 12)) AS before FROM {revenue_lines} GROUP BY country
),
matched AS (SELECT DISTINCT proposal_id, line FROM {rule_matches}),
orders_raw AS (SELECT proposal_id, unnest(line) FROM matched),
losses AS (
    SELECT
        proposal_id, country, count(*) AS removed_lines,
        coalesce(sum(amount), 0) AS removed,
        coalesce(sum(amount) FILTER (category IN ('Books', 'Electronics')), 0) AS lost
    FROM (
        SELECT *, if(status = 'completed', line_total / rate_to_eur, NULL)::DECIMAL(38, 12) AS amount
        FROM {judged_rows} LEFT JOIN rates USING (fx_date, currency)
    )
    GROUP BY proposal_id, country
)
SELECT
    proposal_id, l.country, removed_lines,
    round(removed, 2)::DOUBLE AS removed_eur,
    round(coalesce(before, 0), 2)::DOUBLE AS revenue_before_eur,
    round(coalesce(before, 0) - lost, 2)::DOUBLE AS revenue_after_eur,
    coalesce(before, 0) > 40000 AS qualifies_before,
    coalesce(before, 0) - lost > 40000 AS qualifies_after
FROM losses l LEFT JOIN standing s ON l.country IS NOT DISTINCT FROM s.country
