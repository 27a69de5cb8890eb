-- Job usage of 2026-10-15 matched to the run periods it falls in, widened to whole hours.
SELECT u.record_id, u.workspace_id, u.usage_metadata.job_id AS job_id,
       u.usage_metadata.job_run_id AS run_id, u.usage_start_time, u.usage_end_time,
       u.usage_quantity, t.period_start_time, t.period_end_time, t.result_state
FROM billing_usage u
JOIN job_run_timeline t
      ON u.workspace_id = t.workspace_id
     AND u.usage_metadata.job_id = t.job_id
     AND u.usage_metadata.job_run_id = t.run_id
     AND date_trunc('hour', t.period_start_time) <= u.usage_start_time
     AND u.usage_start_time < date_trunc('hour', t.period_end_time) + INTERVAL 1 HOUR
WHERE u.usage_date = DATE '2026-10-15' AND u.sku_name LIKE '%JOBS%'
