-- Per workspace: pipelines counted by state, and updates and flows counted by the
-- state of their latest valid progress event (by event time, then sequence and id,
-- NULLs first). States compare case-insensitively; other states are not counted.
WITH valid AS (
    SELECT workspace_id, lower(event_type) AS event_type, id, sequence,
           origin.pipeline_id AS pipeline_id, origin.update_id AS update_id, origin.flow_name AS flow_name,
           details.update_progress.state AS update_state, details.flow_progress.status AS flow_status,
           try_cast("timestamp" AS TIMESTAMPTZ) AS event_time
    FROM pipeline_events
    WHERE lower(event_type) IN ('create_update', 'update_progress', 'flow_progress')
      AND origin IS NOT NULL AND details IS NOT NULL
      AND NOT (lower(event_type) = 'update_progress' AND details.update_progress IS NULL)
      AND NOT (lower(event_type) = 'flow_progress' AND details.flow_progress IS NULL)
      AND regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})$')
      AND try_cast("timestamp" AS TIMESTAMPTZ) IS NOT NULL
),
updates AS (
    SELECT workspace_id, 'update' AS kind, lower(update_state) AS state, row_number() OVER (
        PARTITION BY workspace_id, pipeline_id, update_id
        ORDER BY event_time DESC, sequence DESC NULLS LAST, id DESC NULLS LAST) AS rn
    FROM valid WHERE event_type = 'update_progress'
),
flows AS (
    SELECT workspace_id, 'flow' AS kind, lower(flow_status) AS state, row_number() OVER (
        PARTITION BY workspace_id, pipeline_id, update_id, flow_name
        ORDER BY event_time DESC, sequence DESC NULLS LAST, id DESC NULLS LAST) AS rn
    FROM valid WHERE event_type = 'flow_progress'
),
rows AS (
    SELECT workspace_id, 'pipeline' AS kind, lower(state) AS state FROM resources WHERE resource_type = 'pipeline'
    UNION ALL SELECT workspace_id, kind, state FROM updates WHERE rn = 1
    UNION ALL SELECT workspace_id, kind, state FROM flows WHERE rn = 1
    UNION ALL SELECT DISTINCT workspace_id, 'seen' AS kind, NULL AS state FROM valid
)
SELECT workspace_id,
    count(*) FILTER (WHERE kind = 'pipeline' AND state = 'deleted') AS deleted_pipeline_count,
    count(*) FILTER (WHERE kind = 'pipeline' AND state = 'deploying') AS deploying_pipeline_count,
    count(*) FILTER (WHERE kind = 'pipeline' AND state = 'failed') AS failed_pipeline_count,
    count(*) FILTER (WHERE kind = 'pipeline' AND state = 'idle') AS idle_pipeline_count,
    count(*) FILTER (WHERE kind = 'pipeline' AND state = 'recovering') AS recovering_pipeline_count,
    count(*) FILTER (WHERE kind = 'pipeline' AND state = 'resetting') AS resetting_pipeline_count,
    count(*) FILTER (WHERE kind = 'pipeline' AND state = 'running') AS running_pipeline_count,
    count(*) FILTER (WHERE kind = 'pipeline' AND state = 'starting') AS starting_pipeline_count,
    count(*) FILTER (WHERE kind = 'pipeline' AND state = 'stopping') AS stopping_pipeline_count,
    count(*) FILTER (WHERE kind = 'update' AND state = 'created') AS created_update_count,
    count(*) FILTER (WHERE kind = 'update' AND state = 'initializing') AS initializing_update_count,
    count(*) FILTER (WHERE kind = 'update' AND state = 'queued') AS queued_update_count,
    count(*) FILTER (WHERE kind = 'update' AND state = 'resetting') AS resetting_update_count,
    count(*) FILTER (WHERE kind = 'update' AND state = 'running') AS running_update_count,
    count(*) FILTER (WHERE kind = 'update' AND state = 'setting_up_tables') AS setting_up_tables_update_count,
    count(*) FILTER (WHERE kind = 'update' AND state = 'stopping') AS stopping_update_count,
    count(*) FILTER (WHERE kind = 'update' AND state = 'waiting_for_resources') AS waiting_for_resources_update_count,
    count(*) FILTER (WHERE kind = 'flow' AND state = 'idle') AS idle_flow_count,
    count(*) FILTER (WHERE kind = 'flow' AND state = 'planning') AS planning_flow_count,
    count(*) FILTER (WHERE kind = 'flow' AND state = 'queued') AS queued_flow_count,
    count(*) FILTER (WHERE kind = 'flow' AND state = 'running') AS running_flow_count,
    count(*) FILTER (WHERE kind = 'flow' AND state = 'starting') AS starting_flow_count
FROM rows
GROUP BY workspace_id
