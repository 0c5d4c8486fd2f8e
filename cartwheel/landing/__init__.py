"""Ingestion of CSV files from upstream systems, which may be truncated, reordered or duplicated.

Functions here take one row per file: ``file_name``, ``source_name``, ``arrived_at``, ``csv_text``.
"""
