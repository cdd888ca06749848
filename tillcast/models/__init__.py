"""Jobs that train, evaluate, release and apply sales models."""
