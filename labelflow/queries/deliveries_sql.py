"""DuckDB SQL equivalents of the delivery queries that do not require CSV parsing."""

FILE_FINGERPRINTS = """
SELECT file_id, octet_length(content) AS size_bytes, sha256(content) AS sha256,
    min(file_id) OVER (PARTITION BY content) AS first_file_id
FROM csv_files"""
