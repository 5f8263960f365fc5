"""Batch jobs that publish orders and maintain the stored outputs."""
