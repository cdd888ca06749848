"""Row-level column expressions and array helpers that run on executors."""
