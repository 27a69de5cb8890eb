-- Consumption of the 31 days before 2026-12-02 against the same span 61 days earlier.
SELECT CAST(NULL AS VARCHAR) AS sku_name,
       CAST(coalesce(sum(CASE WHEN usage_date >= DATE '2026-11-01' AND usage_date < DATE '2026-12-02'
                              THEN usage_quantity ELSE 0 END), 0) AS DOUBLE) AS current_value,
       CAST(coalesce(sum(CASE WHEN usage_date >= DATE '2026-09-01' AND usage_date < DATE '2026-10-02'
                              THEN usage_quantity ELSE 0 END), 0) AS DOUBLE) AS previous_value
FROM billing_usage
WHERE (usage_date >= DATE '2026-11-01' AND usage_date < DATE '2026-12-02')
   OR (usage_date >= DATE '2026-09-01' AND usage_date < DATE '2026-10-02')
