-- Per poll: distinct runs and task runs in each active state; zeros for idle polls.
WITH polls AS (
    SELECT DISTINCT workspace_id, observed_at FROM job_runs
),
states AS (
    SELECT workspace_id, observed_at, 'job' AS kind, run_id AS id, status.state AS state FROM job_runs
    UNION ALL
    SELECT workspace_id, observed_at, 'task', t.run_id, t.status.state
    FROM (SELECT workspace_id, observed_at, unnest(tasks) AS t FROM job_runs)
),
counts AS (
    SELECT workspace_id, observed_at,
        count(DISTINCT id) FILTER (WHERE kind = 'job' AND state = 'BLOCKED') AS blocked_job_run_count,
        count(DISTINCT id) FILTER (WHERE kind = 'job' AND state = 'WAITING') AS waiting_job_run_count,
        count(DISTINCT id) FILTER (WHERE kind = 'job' AND state = 'PENDING') AS pending_job_run_count,
        count(DISTINCT id) FILTER (WHERE kind = 'job' AND state = 'QUEUED') AS queued_job_run_count,
        count(DISTINCT id) FILTER (WHERE kind = 'job' AND state = 'RUNNING') AS running_job_run_count,
        count(DISTINCT id) FILTER (WHERE kind = 'job' AND state = 'TERMINATING') AS terminating_job_run_count,
        count(DISTINCT id) FILTER (WHERE kind = 'task' AND state = 'BLOCKED') AS blocked_task_run_count,
        count(DISTINCT id) FILTER (WHERE kind = 'task' AND state = 'WAITING') AS waiting_task_run_count,
        count(DISTINCT id) FILTER (WHERE kind = 'task' AND state = 'PENDING') AS pending_task_run_count,
        count(DISTINCT id) FILTER (WHERE kind = 'task' AND state = 'QUEUED') AS queued_task_run_count,
        count(DISTINCT id) FILTER (WHERE kind = 'task' AND state = 'RUNNING') AS running_task_run_count,
        count(DISTINCT id) FILTER (WHERE kind = 'task' AND state = 'TERMINATING') AS terminating_task_run_count
    FROM states
    GROUP BY workspace_id, observed_at
)
SELECT p.workspace_id, p.observed_at,
       coalesce(blocked_job_run_count, 0) AS blocked_job_run_count,
       coalesce(waiting_job_run_count, 0) AS waiting_job_run_count,
       coalesce(pending_job_run_count, 0) AS pending_job_run_count,
       coalesce(queued_job_run_count, 0) AS queued_job_run_count,
       coalesce(running_job_run_count, 0) AS running_job_run_count,
       coalesce(terminating_job_run_count, 0) AS terminating_job_run_count,
       coalesce(blocked_task_run_count, 0) AS blocked_task_run_count,
       coalesce(waiting_task_run_count, 0) AS waiting_task_run_count,
       coalesce(pending_task_run_count, 0) AS pending_task_run_count,
       coalesce(queued_task_run_count, 0) AS queued_task_run_count,
       coalesce(running_task_run_count, 0) AS running_task_run_count,
       coalesce(terminating_task_run_count, 0) AS terminating_task_run_count
FROM polls p
LEFT JOIN counts c ON p.workspace_id = c.workspace_id AND p.observed_at = c.observed_at
