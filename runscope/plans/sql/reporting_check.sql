-- Rows received per dataset and workspace.
SELECT 'billing_usage' AS dataset, workspace_id, count(*) AS rows FROM billing_usage GROUP BY 2
UNION ALL SELECT 'job_runs', workspace_id, count(*) FROM job_runs GROUP BY 2
UNION ALL SELECT 'pipeline_events', workspace_id, count(*) FROM pipeline_events GROUP BY 2
UNION ALL SELECT 'query_history', workspace_id, count(*) FROM query_history GROUP BY 2
UNION ALL SELECT 'spark_app_polls', workspace_id, count(*) FROM spark_app_polls GROUP BY 2
UNION ALL SELECT 'job_run_timeline', workspace_id, count(*) FROM job_run_timeline GROUP BY 2
UNION ALL SELECT 'job_versions', workspace_id, count(*) FROM job_versions GROUP BY 2
