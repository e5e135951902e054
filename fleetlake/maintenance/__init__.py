"""Lake maintenance: compaction, versioning, retention and erasure of personal data."""
