SELECT reject_reason, count(*) AS how_many FROM {quarantine_orders} GROUP BY ALL
