"""Landing zone sources, backed by a bucket, a folder, or tables that store objects as rows."""
