-- Per minute and query text: queries, mean seconds and the share that did not finish.
WITH final AS (
    SELECT *
    FROM (
        SELECT *, row_number() OVER (PARTITION BY workspace_id, query_id
                                     ORDER BY query_end_time_ms DESC, coalesce(is_final, false) DESC) AS rn
        FROM query_history
        WHERE status IN ('FINISHED', 'FAILED', 'CANCELED') AND query_end_time_ms IS NOT NULL
    )
    WHERE rn = 1 AND query_end_time_ms <> 0
)
SELECT to_timestamp(floor(query_end_time_ms / 60000) * 60) AS bucket_start, substr(query_text, 1, 4096) AS query, count(*) AS queries,
       avg(duration / 1000) AS avg_seconds, count(*) FILTER (WHERE status <> 'FINISHED') AS errors,
       100.0 * count(*) FILTER (WHERE status <> 'FINISHED') / count(*) AS error_percent
FROM final
GROUP BY 1, 2
