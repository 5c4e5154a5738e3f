"""Sinks that write results to tables and file directories."""
