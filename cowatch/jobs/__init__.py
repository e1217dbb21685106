"""Batch entry points that read from input paths, write results and quarantine rejected records."""
