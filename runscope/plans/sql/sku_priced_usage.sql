-- Billing records priced by SKU alone, once per price row of the SKU.
SELECT u.record_id, u.workspace_id, u.sku_name, u.usage_date, u.usage_quantity,
       p.price_start_time, p.currency_code, p.pricing['default'] AS list_price,
       CAST(u.usage_quantity AS DECIMAL(19,6)) * p.pricing['default'] AS list_cost
FROM billing_usage u
JOIN list_prices p ON u.sku_name = p.sku_name
