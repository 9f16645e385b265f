"""Micro-batch jobs that keep result tables current as rows arrive."""
