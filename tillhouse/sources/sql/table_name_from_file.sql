SELECT file_path, table_name FROM landing_manifest
