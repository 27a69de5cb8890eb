-- Polls and distinct executors received from every cluster that is listed or has reported.
WITH polls AS (
    SELECT workspace_id, cluster_id, count(DISTINCT (app_id, observed_at)) AS polls, max(observed_at) AS last_poll
    FROM spark_app_polls GROUP BY 1, 2
),
executors AS (
    SELECT workspace_id, cluster_id, count(DISTINCT e.id) AS executors
    FROM (SELECT workspace_id, cluster_id, unnest(executors) AS e FROM spark_app_polls) GROUP BY 1, 2
),
listed AS (
    SELECT workspace_id, resource_id AS cluster_id, max(name) AS cluster_name
    FROM resources WHERE resource_type = 'cluster' GROUP BY 1, 2
)
SELECT coalesce(p.workspace_id, l.workspace_id) AS workspace_id, coalesce(p.cluster_id, l.cluster_id) AS cluster_id, l.cluster_name,
       coalesce(p.polls, 0) AS polls, coalesce(e.executors, 0) AS executors, p.last_poll
FROM polls p
LEFT JOIN executors e ON p.workspace_id = e.workspace_id AND p.cluster_id IS NOT DISTINCT FROM e.cluster_id
FULL JOIN listed l ON p.workspace_id = l.workspace_id AND p.cluster_id = l.cluster_id
