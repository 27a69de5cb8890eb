-- Counts of finished, failed, spilling, shuffling, pruning and overload-queued queries.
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
SELECT count(*) FILTER (WHERE status = 'FINISHED') AS finished,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE metrics.spill_to_disk_bytes > 0) AS spilling,
       count(*) FILTER (WHERE metrics.network_sent_bytes > 0) AS shuffling,
       count(*) FILTER (WHERE metrics.pruned_bytes > 0 OR metrics.pruned_files_count > 0) AS pruning,
       count(*) FILTER (WHERE metrics.overloading_queue_start_timestamp > 0) AS overload_queued
FROM final
