-- Workflow job and task-run ids, or pipeline, update and flow ids, recognised in job groups.
WITH jobs AS (
    SELECT workspace_id, app_id, j.jobId AS job_id, j.jobGroup AS job_group
    FROM (SELECT workspace_id, app_id, unnest(jobs) AS j FROM spark_app_polls)
),
per_job AS (
    SELECT app_id, job_id, any_value(workspace_id) AS workspace_id,
           arg_max(job_group, job_group IS NOT NULL) AS job_group
    FROM jobs
    GROUP BY app_id, job_id
),
trimmed AS (
    SELECT *, regexp_replace(job_group, '^\s+|\s+$', '', 'g') AS g FROM per_job
),
parsed AS (
    SELECT *,
        regexp_full_match(g, '[^_]+_[^_]+_job-(\d+)-run-(\d+)-action-(\d+)') AS is_wf,
        TRY_CAST(regexp_extract(g, '^[^_]+_[^_]+_job-(\d+)-run-(\d+)-action-(\d+)$', 1) AS BIGINT) AS j,
        TRY_CAST(regexp_extract(g, '^[^_]+_[^_]+_job-(\d+)-run-(\d+)-action-(\d+)$', 2) AS BIGINT) AS r,
        regexp_full_match(g, '[^_]+_[^_]+_dlt-([a-fA-F0-9\-]+)') AS is_dlt,
        regexp_full_match(g, '([a-fA-F0-9\-]+)#([a-fA-F0-9\-]+)#([a-fA-F0-9\-]+)') AS is_flow
    FROM trimmed
)
SELECT workspace_id, app_id, job_id, job_group,
       CASE WHEN is_wf AND j IS NOT NULL AND r IS NOT NULL THEN j END AS workflow_job_id,
       CASE WHEN is_wf AND j IS NOT NULL AND r IS NOT NULL THEN r END AS task_run_id,
       CASE WHEN is_dlt THEN regexp_extract(g, '^[^_]+_[^_]+_dlt-([a-fA-F0-9\-]+)$', 1)
            WHEN is_flow THEN regexp_extract(g, '^([a-fA-F0-9\-]+)#([a-fA-F0-9\-]+)#([a-fA-F0-9\-]+)$', 1)
       END AS pipeline_id,
       CASE WHEN is_flow THEN regexp_extract(g, '^([a-fA-F0-9\-]+)#([a-fA-F0-9\-]+)#([a-fA-F0-9\-]+)$', 3) END AS update_id,
       CASE WHEN is_flow THEN regexp_extract(g, '^([a-fA-F0-9\-]+)#([a-fA-F0-9\-]+)#([a-fA-F0-9\-]+)$', 2) END AS flow_id
FROM parsed
