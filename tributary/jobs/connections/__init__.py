"""Cross-source jobs: spec-driven ingestion and connector reads."""
