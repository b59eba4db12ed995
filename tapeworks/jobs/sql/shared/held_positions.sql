-- The positions held at the end of the changelog.
SELECT *
FROM positions
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY seq DESC, partition_no DESC) = 1
    AND NOT deleted
