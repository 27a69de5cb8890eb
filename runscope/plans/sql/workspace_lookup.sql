-- Workspace id with its lower-cased URL host and normalised URL.
SELECT workspace_id, host AS instance_name, 'https://' || host AS workspace_url
FROM (
    SELECT workspace_id,
           nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]+)', 1)), '') AS host
    FROM workspaces
)
