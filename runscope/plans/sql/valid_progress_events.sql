-- Well-formed progress events, one row per distinct id, with the parsed event time.
SELECT DISTINCT id, workspace_id, lower(event_type) AS event_type,
       try_cast("timestamp" AS TIMESTAMPTZ) AS event_time, sequence,
       origin.pipeline_id AS pipeline_id, origin.pipeline_name AS pipeline_name,
       origin.update_id AS update_id, origin.flow_id AS flow_id, origin.flow_name AS flow_name,
       details.update_progress.state AS update_state, upper(details.flow_progress.status) AS flow_status
FROM pipeline_events
WHERE lower(event_type) IN ('create_update', 'update_progress', 'flow_progress')
  AND origin IS NOT NULL AND details IS NOT NULL
  AND NOT (lower(event_type) = 'update_progress' AND details.update_progress IS NULL)
  AND NOT (lower(event_type) = 'flow_progress' AND details.flow_progress IS NULL)
  AND regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})$')
  AND try_cast("timestamp" AS TIMESTAMPTZ) IS NOT NULL
