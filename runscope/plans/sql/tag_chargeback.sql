-- Monthly list cost by value of the tag 'team': the latest job tags lie over the record's own.
WITH jobs AS (
    SELECT workspace_id, job_id, tags
    FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id ORDER BY change_time DESC, name DESC NULLS LAST) AS rn
          FROM job_versions)
    WHERE rn = 1
),
costs AS (
    SELECT CAST(date_trunc('month', u.usage_date) AS DATE) AS month, p.currency_code,
           CASE WHEN list_contains(map_keys(j.tags), 'team') THEN j.tags['team'] ELSE u.custom_tags['team'] END AS tag_value,
           count(DISTINCT u.record_id) AS records,
           coalesce(sum(CAST(u.usage_quantity AS DECIMAL(19,6)) * p.pricing['default']), 0) AS cost
    FROM billing_usage u
    JOIN list_prices p
          ON u.cloud = p.cloud AND u.sku_name = p.sku_name
         AND u.usage_start_time >= p.price_start_time
         AND (p.price_end_time IS NULL OR u.usage_end_time <= p.price_end_time)
    LEFT JOIN jobs j ON u.workspace_id = j.workspace_id AND u.usage_metadata['job_id'] = j.job_id
    GROUP BY 1, 2, 3
)
SELECT month, currency_code, tag_value, records, CAST(cost AS DOUBLE) AS list_cost,
       100 * CAST(cost AS DOUBLE) / nullif(CAST(sum(cost) OVER (PARTITION BY month, currency_code) AS DOUBLE), 0) AS share_percent
FROM costs
