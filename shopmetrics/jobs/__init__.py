"""Batch jobs that read stored data, apply operators, write the results and report on the run."""
