"""Input readers for Parquet tables (batch and streaming) and raw downloaded files."""
