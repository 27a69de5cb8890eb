-- List cost per job of usage day 2026-10-15, with its distinct run count.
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
    SELECT u.workspace_id, u.usage_metadata.job_id AS job_id,
           u.usage_metadata.job_run_id AS run_id, u.identity_metadata.run_as AS run_as,
           u.usage_start_time, u.usage_end_time, u.record_id,
           CAST(u.usage_quantity AS DECIMAL(19,6)) * p.pricing['default'] AS cost
    FROM billing_usage u
    JOIN list_prices p
      ON u.cloud = p.cloud AND u.sku_name = p.sku_name
     AND u.usage_start_time >= p.price_start_time
     AND (p.price_end_time IS NULL OR u.usage_end_time <= p.price_end_time)
    WHERE u.usage_date = DATE '2026-10-15' AND u.sku_name LIKE '%JOBS%'
      AND u.usage_metadata.job_id IS NOT NULL
),
per_job AS (
    SELECT workspace_id, job_id, count(DISTINCT run_id) AS runs,
           arg_min(run_as, (usage_start_time, record_id)) FILTER (WHERE run_as IS NOT NULL) AS run_as,
           CAST(sum(cost) AS DOUBLE) AS list_cost, max(usage_end_time) AS last_seen_date
    FROM priced
    GROUP BY workspace_id, job_id
)
SELECT r.workspace_id, r.job_id, j.job_name, r.runs, r.run_as, r.list_cost, r.last_seen_date
FROM per_job r
LEFT JOIN latest_jobs j ON r.workspace_id = j.workspace_id AND r.job_id = j.job_id
