-- Distinct usage records by month, SKU and how many list prices are valid for them.
WITH records AS (
    SELECT record_id, usage_date, cloud, sku_name, usage_start_time, usage_end_time, usage_quantity, count(*) AS copies
    FROM billing_usage
    GROUP BY ALL
),
matched AS (
    SELECT r.*, count(p.sku_name) AS prices, count(p.pricing['default']) AS set_prices,
           CAST(coalesce(sum(CAST(r.usage_quantity AS DECIMAL(19,6)) * p.pricing['default']), 0) AS DECIMAL(28,12)) AS cost
    FROM records r
    LEFT JOIN list_prices p
           ON r.cloud = p.cloud AND r.sku_name = p.sku_name
          AND r.usage_start_time >= p.price_start_time
          AND (p.price_end_time IS NULL OR r.usage_end_time <= p.price_end_time)
    GROUP BY ALL
)
SELECT CAST(date_trunc('month', usage_date) AS DATE) AS month, cloud, sku_name,
       CASE WHEN prices > 1 THEN 'several_prices'
            WHEN prices = 1 AND set_prices = 0 THEN 'null_price'
            WHEN prices = 1 THEN 'priced'
            WHEN (cloud, sku_name) IN (SELECT (cloud, sku_name) FROM list_prices) THEN 'no_valid_price'
            ELSE 'unknown_sku' END AS finding,
       count(*) AS records, sum(copies - 1) AS repeated_rows, CAST(sum(usage_quantity) AS DOUBLE) AS usage_quantity,
       CAST(sum(cost * CAST(copies AS DECIMAL(9,0))) AS DOUBLE) AS reported_cost,
       CAST(sum(cost * CAST(copies - 1 AS DECIMAL(9,0))) AS DOUBLE) AS repeated_cost
FROM matched
GROUP BY ALL
