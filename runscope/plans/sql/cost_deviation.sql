-- Per job over the 31 days before 2026-12-02: run-day count, total, mean, max and p90 of run cost.
WITH latest_jobs AS (
    SELECT workspace_id, job_id, name AS job_name
    FROM (
        SELECT workspace_id, job_id, name,
               row_number() OVER (PARTITION BY workspace_id, job_id
                                  ORDER BY change_time DESC, name DESC NULLS LAST) AS rn
        FROM job_versions
    )
    WHERE rn = 1
),
priced AS (
    SELECT u.usage_date, u.workspace_id, u.usage_metadata.job_id AS job_id,
           u.usage_metadata.job_run_id AS run_id, CAST(u.usage_quantity AS DECIMAL(19,6)) * p.pricing['default'] AS cost
    FROM billing_usage u
    JOIN list_prices p
      ON u.cloud = p.cloud AND u.sku_name = p.sku_name
     AND u.usage_start_time >= p.price_start_time
     AND (p.price_end_time IS NULL OR u.usage_end_time <= p.price_end_time)
    WHERE u.usage_date >= DATE '2026-11-01' AND u.usage_date < DATE '2026-12-02'
      AND u.sku_name LIKE '%JOBS%' AND u.usage_metadata.job_id IS NOT NULL
      AND u.usage_metadata.job_run_id IS NOT NULL
),
run_days AS (
    SELECT usage_date, workspace_id, job_id, run_id, CAST(sum(cost) AS DOUBLE) AS list_cost
    FROM priced
    GROUP BY usage_date, workspace_id, job_id, run_id
),
per_job AS (
    SELECT r.workspace_id, r.job_id, j.job_name, count(*) AS runs, sum(list_cost) AS total_cost,
           avg(list_cost) AS mean_cost, max(list_cost) AS max_cost,
           quantile_cont(list_cost, 0.9) AS p90_cost
    FROM run_days r
    LEFT JOIN latest_jobs j ON r.workspace_id = j.workspace_id AND r.job_id = j.job_id
    GROUP BY r.workspace_id, r.job_id, j.job_name
)
SELECT *, max_cost - p90_cost AS max_minus_p90
FROM per_job
ORDER BY runs DESC, workspace_id, job_id, job_name NULLS FIRST
LIMIT 100
