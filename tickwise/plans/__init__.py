"""Batch jobs and query functions of ``(spark, folder)`` over landed tables."""
