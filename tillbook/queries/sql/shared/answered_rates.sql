-- The rate API's responses with the RON `rate` of those that are usable.
SELECT
    *,
    CASE WHEN http_status = 200 AND json_type(ron) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND try_cast(ron AS DOUBLE) > 0 THEN try_cast(ron AS DOUBLE) END AS rate
FROM (SELECT *, if(json_valid(payload), payload, 'null') -> '$.rates.RON' AS ron FROM fx_responses)
