-- One row per executor per poll. Numeric NULLs read 0; peaks are NULL when the
-- executor has no peak metrics; add_time is NULL unless of the exact Spark form.
SELECT workspace_id, app_id, app_name, observed_at, e.id AS executor_id,
       e.isActive AS is_active, e.isExcluded AS is_excluded,
       CASE WHEN regexp_matches(e.addTime, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}GMT$')
            THEN try_strptime(substr(e.addTime, 1, 23), '%Y-%m-%dT%H:%M:%S.%g') END AS add_time,
       coalesce(e.rddBlocks, 0) AS rdd_block_count,
       coalesce(e.memoryUsed, 0) AS memory_used_bytes,
       coalesce(e.diskUsed, 0) AS disk_used_bytes,
       coalesce(e.totalCores, 0) AS core_count,
       coalesce(e.maxTasks, 0) AS max_tasks,
       coalesce(e.activeTasks, 0) AS active_task_count,
       coalesce(e.failedTasks, 0) AS failed_task_count,
       coalesce(e.completedTasks, 0) AS completed_task_count,
       coalesce(e.totalTasks, 0) AS task_count,
       coalesce(e.totalDuration, 0) AS task_duration,
       coalesce(e.totalGCTime, 0) AS gc_duration,
       coalesce(e.totalInputBytes, 0) AS input_bytes,
       coalesce(e.totalShuffleRead, 0) AS shuffle_read_bytes,
       coalesce(e.totalShuffleWrite, 0) AS shuffle_write_bytes,
       coalesce(e.maxMemory, 0) AS memory_total_bytes,
       coalesce(e.memoryMetrics.usedOnHeapStorageMemory, 0) AS on_heap_memory_used_bytes,
       coalesce(e.memoryMetrics.usedOffHeapStorageMemory, 0) AS off_heap_memory_used_bytes,
       coalesce(e.memoryMetrics.totalOnHeapStorageMemory, 0) AS on_heap_memory_total_bytes,
       coalesce(e.memoryMetrics.totalOffHeapStorageMemory, 0) AS off_heap_memory_total_bytes,
       CASE WHEN e.peakMemoryMetrics IS NOT NULL THEN coalesce(e.peakMemoryMetrics.JVMHeapMemory, 0) END
           AS peak_jvm_heap_memory_used_bytes,
       CASE WHEN e.peakMemoryMetrics IS NOT NULL THEN coalesce(e.peakMemoryMetrics.JVMOffHeapMemory, 0) END
           AS peak_jvm_off_heap_memory_used_bytes,
       CASE WHEN e.peakMemoryMetrics IS NOT NULL THEN coalesce(e.peakMemoryMetrics.TotalGCTime, 0) END
           AS peak_total_gc_duration
FROM (SELECT workspace_id, app_id, app_name, observed_at, unnest(executors) AS e FROM spark_app_polls)
