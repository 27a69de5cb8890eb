-- Job costs of every usage day with records ingested more than a day later, before and after those.
WITH priced AS (
    SELECT u.usage_date, u.workspace_id, u.usage_metadata['job_id'] AS job_id, u.record_id, u.ingestion_date,
           u.ingestion_date - u.usage_date > 1 AS late,
           coalesce(CAST(u.usage_quantity AS DECIMAL(19,6)) * p.pricing['default'], 0) AS cost
    FROM billing_usage u
    JOIN list_prices p
          ON u.cloud = p.cloud AND u.sku_name = p.sku_name
         AND u.usage_start_time >= p.price_start_time
         AND (p.price_end_time IS NULL OR u.usage_end_time <= p.price_end_time)
    WHERE u.sku_name LIKE '%JOBS%' AND u.usage_metadata['job_id'] IS NOT NULL
)
SELECT usage_date, workspace_id, job_id, count(DISTINCT record_id) FILTER (WHERE late) AS late_records,
       CAST(coalesce(sum(cost) FILTER (WHERE NOT late), 0) AS DOUBLE) AS published_cost,
       CAST(sum(cost) FILTER (WHERE late) AS DOUBLE) AS late_cost, CAST(sum(cost) AS DOUBLE) AS restated_cost,
       max(ingestion_date) FILTER (WHERE late) AS last_ingestion_date
FROM priced
GROUP BY 1, 2, 3
HAVING bool_or(late)
