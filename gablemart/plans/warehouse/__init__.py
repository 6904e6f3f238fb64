"""Core warehouse tables: yearly aggregates per source, the fact table and the ZIP dimension."""
