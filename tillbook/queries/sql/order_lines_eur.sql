SELECT * EXCLUDE (fx_date), line_total / rate_to_eur AS amount_eur
FROM (SELECT *, fx_reference_date AS fx_date FROM {clean_orders})
JOIN {build_fx_rates} USING (fx_date, currency)
