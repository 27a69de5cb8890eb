-- List cost of each cluster, and the part that paid for idle processors by the mean CPU within each billed record.
WITH records AS (
    SELECT row_number() OVER () AS n, u.workspace_id, u.usage_metadata['cluster_id'] AS cluster_id, u.usage_start_time, u.usage_end_time,
           coalesce(CAST(u.usage_quantity AS DECIMAL(19,6)) * p.pricing['default'], 0) AS cost
    FROM billing_usage u
    JOIN list_prices p
          ON u.cloud = p.cloud AND u.sku_name = p.sku_name
         AND u.usage_start_time >= p.price_start_time
         AND (p.price_end_time IS NULL OR u.usage_end_time <= p.price_end_time)
    WHERE u.usage_metadata['cluster_id'] IS NOT NULL
),
loads AS (
    SELECT r.n, avg(s.cpu_percent) AS cpu
    FROM records r
    JOIN (SELECT DISTINCT * FROM host_samples) s
          ON r.cluster_id = s.cluster_id AND r.usage_start_time <= s.observed_at AND s.observed_at < r.usage_end_time
    GROUP BY r.n
)
SELECT workspace_id, cluster_id, CAST(sum(cost) AS DOUBLE) AS list_cost,
       CAST(coalesce(sum(cost) FILTER (cpu IS NOT NULL), 0) AS DOUBLE) AS measured_cost,
       sum(CAST(cost AS DOUBLE) * (1 - cpu / 100)) AS idle_cost,
       CASE WHEN measured_cost <> 0 THEN 100 * idle_cost / measured_cost END AS idle_percent
FROM records LEFT JOIN loads USING (n)
GROUP BY workspace_id, cluster_id
