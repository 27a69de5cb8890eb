-- Per repaired run: repairs over all history, repair time, and the unsuccessful cost of 2026-10-15.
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
matched AS (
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
),
runs AS (
    SELECT workspace_id, job_id, run_id, count(*) AS terminal_rows,
           min(period_end_time) AS first_end,
           max(period_end_time) FILTER (WHERE result_state = 'SUCCEEDED') AS success_end
    FROM job_run_timeline
    WHERE result_state IS NOT NULL
    GROUP BY workspace_id, job_id, run_id
    HAVING count(*) > 1
),
unsuccessful AS (
    SELECT workspace_id, job_id, run_id, sum(attempt_cost) AS list_cost,
           arg_min(run_as, (usage_end_time, record_id)) FILTER (WHERE run_as IS NOT NULL) AS run_as
    FROM attempts
    WHERE result_state <> 'SUCCEEDED'
    GROUP BY workspace_id, job_id, run_id
)
SELECT r.workspace_id, r.job_id, r.run_id, j.job_name, u.run_as, r.terminal_rows - 1 AS repairs,
       CAST(u.list_cost AS DOUBLE) AS list_cost,
       CAST(trunc(epoch(r.success_end) - epoch(r.first_end)) AS BIGINT) AS repair_time_seconds
FROM runs r
LEFT JOIN unsuccessful u ON r.workspace_id = u.workspace_id AND r.job_id = u.job_id AND r.run_id = u.run_id
LEFT JOIN latest_jobs j ON r.workspace_id = j.workspace_id AND r.job_id = j.job_id
