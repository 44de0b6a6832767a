"""Readers for order feeds: Parquet tables, CSV folders and uploaded CSV bytes."""
