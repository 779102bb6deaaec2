"""Batch jobs that compose operators, write to the lake and report their results."""
