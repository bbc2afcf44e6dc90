WITH orders_raw AS {current_source}
(WITH published AS (FROM orders_raw) SELECT 'orders_raw' AS table_name, * FROM {control_figures})
UNION ALL
(WITH published AS {clean_orders} SELECT 'orders_clean', * FROM {control_figures})
UNION ALL
(WITH published AS {quarantine_orders} SELECT 'orders_quarantine', * FROM {control_figures})
UNION ALL
(WITH published AS {build_fx_rates} SELECT 'fx_rates', * FROM {control_figures})
UNION ALL
(WITH published AS {customer_spend_eur} SELECT 'customer_spend_eur', * FROM {control_figures})
UNION ALL
(
    WITH published AS {country_category_revenue}
    SELECT 'country_category_revenue', * FROM {control_figures}
)
