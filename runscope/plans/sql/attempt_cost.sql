-- Cost of each terminal attempt of a run on 2026-10-15: running cost differenced per run.
WITH matched AS (
    SELECT u.record_id, u.workspace_id, u.usage_metadata.job_id AS job_id,
           u.usage_metadata.job_run_id AS run_id, u.usage_end_time, t.period_start_time,
           t.period_end_time, t.result_state, u.identity_metadata.run_as AS run_as,
           CAST(u.usage_quantity AS DECIMAL(19,6)) * p.pricing['default'] AS cost
    FROM billing_usage u
    JOIN job_run_timeline t
      ON u.workspace_id = t.workspace_id
     AND u.usage_metadata.job_id = t.job_id
     AND u.usage_metadata.job_run_id = t.run_id
     AND date_trunc('hour', t.period_start_time) <= u.usage_start_time
     AND u.usage_start_time < date_trunc('hour', t.period_end_time) + INTERVAL 1 HOUR
    JOIN list_prices p
      ON u.cloud = p.cloud AND u.sku_name = p.sku_name
     AND u.usage_start_time >= p.price_start_time
     AND (p.price_end_time IS NULL OR u.usage_end_time <= p.price_end_time)
    WHERE u.usage_date = DATE '2026-10-15' AND u.sku_name LIKE '%JOBS%'
),
running AS (
    SELECT *, sum(cost) OVER (
        PARTITION BY workspace_id, job_id, run_id
        ORDER BY usage_end_time NULLS FIRST, period_end_time NULLS FIRST,
                 period_start_time NULLS FIRST, result_state NULLS FIRST, record_id NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_cost
    FROM matched
),
attempts AS (
    SELECT workspace_id, job_id, run_id, record_id, result_state, usage_end_time, period_end_time,
           run_as,
           running_cost - coalesce(lag(running_cost) OVER (
               PARTITION BY workspace_id, job_id, run_id
               ORDER BY usage_end_time NULLS FIRST, period_end_time NULLS FIRST,
                        period_start_time NULLS FIRST, result_state NULLS FIRST,
                        record_id NULLS FIRST), 0) AS attempt_cost
    FROM running
    WHERE result_state IS NOT NULL
)
SELECT workspace_id, job_id, run_id, record_id, result_state, usage_end_time, period_end_time,
       run_as, CAST(attempt_cost AS DOUBLE) AS attempt_cost
FROM attempts
