"""Schedulable batch jobs that read from and write to storage paths and report their results."""
