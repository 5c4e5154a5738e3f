"""Plant historian jobs for sensor samples, the asset hierarchy and event frames."""
