-- The live record in force at the end of each day that either typed log has.
SELECT d.day, p.*
FROM (SELECT DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM typed_logs) d
JOIN position_versions p ON CAST(valid_from AT TIME ZONE 'UTC' AS DATE) <= d.day
QUALIFY row_number() OVER (PARTITION BY d.day, msg_key ORDER BY seq DESC, partition_no DESC) = 1
    AND NOT deleted
