-- Per query text (cut to 4,096 characters): executions, errors, failures and mean spill.
WITH final AS (
    SELECT *
    FROM (
        SELECT *, row_number() OVER (PARTITION BY workspace_id, query_id
                                     ORDER BY query_end_time_ms DESC, coalesce(is_final, false) DESC) AS rn
        FROM query_history
        WHERE status IN ('FINISHED', 'FAILED', 'CANCELED') AND query_end_time_ms IS NOT NULL
    )
    WHERE rn = 1
)
SELECT substring(query_text, 1, 4096) AS query, count(*) AS executions,
       count(*) FILTER (WHERE status <> 'FINISHED') AS errors,
       100.0 * count(*) FILTER (WHERE status <> 'FINISHED') / count(*) AS error_percent,
       count(*) FILTER (WHERE status = 'FAILED') AS failures,
       avg(metrics.spill_to_disk_bytes) FILTER (WHERE metrics.spill_to_disk_bytes > 0) AS avg_spill_bytes
FROM final
GROUP BY substring(query_text, 1, 4096)
