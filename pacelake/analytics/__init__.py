"""Training, location and workout partner reports computed from the stored tables."""
