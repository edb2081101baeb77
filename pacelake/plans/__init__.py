"""Load plans: multi-step pipelines that write to storage."""
