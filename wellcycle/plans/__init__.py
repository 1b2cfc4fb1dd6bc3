"""Restartable end-to-end jobs. Each takes its inputs, a run date if needed, and its output directories."""
