-- Every billing record joined to every list price valid for it, with its exact list cost.
SELECT u.record_id, u.workspace_id, u.sku_name, u.cloud, u.usage_start_time, u.usage_end_time,
       u.usage_date, u.usage_quantity, p.currency_code, p.pricing['default'] AS list_price,
       CAST(u.usage_quantity AS DECIMAL(19,6)) * p.pricing['default'] AS list_cost
FROM billing_usage u
JOIN list_prices p
      ON u.cloud = p.cloud AND u.sku_name = p.sku_name
     AND u.usage_start_time >= p.price_start_time
     AND (p.price_end_time IS NULL OR u.usage_end_time <= p.price_end_time)
