-- Newest version of every job: greatest change_time, then greatest name (NULL lowest).
SELECT workspace_id, job_id, name, tags, change_time, delete_time
FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id
                                 ORDER BY change_time DESC, name DESC NULLS LAST) AS rn
    FROM job_versions
)
WHERE rn = 1
