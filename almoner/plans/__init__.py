"""Migration orchestration: stage definitions, execution order and restarts."""
