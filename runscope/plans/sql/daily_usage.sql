-- Total daily consumption over the 31 days before 2026-12-02.
SELECT usage_date AS day, CAST(NULL AS VARCHAR) AS group_value,
       CAST(sum(usage_quantity) AS DOUBLE) AS value
FROM billing_usage
WHERE usage_date >= DATE '2026-11-01' AND usage_date < DATE '2026-12-02'
GROUP BY usage_date
