"""Whole jobs over a folder of tables: reports, backfill, resume, rebuild, producer."""
