"""Multi-step plans: the versioned warehouse, ingest runs, mart refresh and schedule replay."""
