-- The 20 dearest (job name, workspace, run-as) groups of job usage in the 31 days before 2026-12-02.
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
usage AS (
    SELECT u.workspace_id, u.usage_metadata.job_id AS job_id, u.identity_metadata.run_as AS run_as,
           coalesce(CAST(u.usage_quantity AS DECIMAL(19,6)) * p.pricing['default'], 0) AS cost
    FROM billing_usage u
    LEFT JOIN list_prices p
      ON u.cloud = p.cloud AND u.sku_name = p.sku_name
     AND u.usage_start_time >= p.price_start_time
     AND (p.price_end_time IS NULL OR u.usage_end_time <= p.price_end_time)
    WHERE u.usage_date >= DATE '2026-11-01' AND u.usage_date < DATE '2026-12-02'
      AND u.sku_name LIKE '%JOBS%' AND u.usage_metadata.job_id IS NOT NULL
),
named AS (
    SELECT j.job_name,
           nullif(lower(regexp_extract(w.url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]+)', 1)), '') AS workspace_name,
           u.run_as, u.cost
    FROM usage u
    LEFT JOIN latest_jobs j ON u.workspace_id = j.workspace_id AND u.job_id = j.job_id
    LEFT JOIN workspaces w ON u.workspace_id = w.workspace_id
)
SELECT job_name, workspace_name, run_as, CAST(sum(cost) AS DOUBLE) AS cost
FROM named
GROUP BY job_name, workspace_name, run_as
ORDER BY sum(cost) DESC, job_name NULLS FIRST, workspace_name NULLS FIRST, run_as NULLS FIRST
LIMIT 20
