"""DuckDB SQL equivalents of the upload jobs that do not read file contents."""

PENDING_UPLOADS = """
SELECT upload, if(suffix(upload, '.db'), 'ios', 'android') AS platform, arrived_at
FROM phone_uploads ANTI JOIN ingested_paths USING (upload)
WHERE suffix(upload, '.db') OR suffix(upload, '.dbr')
"""
