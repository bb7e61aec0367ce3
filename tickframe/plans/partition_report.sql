-- Every part of the futures_store database, active or not.
SELECT host_name, "table", "partition", name, active, partition_id, rows, disk_name,
       data_compressed_bytes, data_uncompressed_bytes, marks_bytes, modification_time
FROM storage_catalog WHERE database = 'futures_store'
