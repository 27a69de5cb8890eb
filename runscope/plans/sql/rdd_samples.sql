-- One row per cached RDD per poll; numeric NULLs read as 0.
SELECT workspace_id, app_id, observed_at, r.id AS rdd_id, r.name AS rdd_name,
       coalesce(r.numPartitions, 0) AS partition_count,
       coalesce(r.numCachedPartitions, 0) AS cached_partition_count,
       r.storageLevel AS storage_level, coalesce(r.memoryUsed, 0) AS memory_used_bytes,
       coalesce(r.diskUsed, 0) AS disk_used_bytes
FROM (SELECT workspace_id, app_id, observed_at, unnest(rdds) AS r FROM spark_app_polls)
