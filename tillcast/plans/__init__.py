"""End-to-end pipelines that chain multiple jobs."""
