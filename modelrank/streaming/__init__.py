"""Incremental versions of the stop-visit job: a continuous stream and a daily merge."""
