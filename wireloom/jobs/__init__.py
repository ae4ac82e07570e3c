"""Restartable batch jobs that turn inputs into stored tables, reports and models."""
