"""Batch jobs that read and write folders."""
