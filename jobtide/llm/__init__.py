"""Operators for preparing training text: token counts, chat formatting,
decontamination, deduplication, secret scans, quality rules, mixing and
token files. Each module holds one operator and the query that runs it over
a folder of tables."""
