"""Batch jobs that read from input paths and write their results to storage.

A study's output directory contains the split tables under ``process/`` and all model artifacts under ``final/``.
"""

PROCESS = "process"
FINAL = "final"
