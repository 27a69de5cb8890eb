-- The price catalogue as an eight-column lookup; rows without start or price are left out.
SELECT account_id, sku_name, cloud, currency_code, usage_unit,
       CAST(pricing['default'] AS DOUBLE) AS list_price,
       epoch_ms(price_start_time) AS price_start_time,
       coalesce(epoch_ms(price_end_time), 0) AS price_end_time
FROM list_prices
WHERE price_start_time IS NOT NULL AND pricing['default'] IS NOT NULL
