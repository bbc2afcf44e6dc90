-- The usable quote that counts for each currency and quote date.
SELECT currency, quote_date, rate
FROM fx_quotes
WHERE isfinite(rate) AND rate > 0
QUALIFY row_number() OVER (
    PARTITION BY currency, quote_date ORDER BY published_at DESC, quote_id DESC
) = 1
