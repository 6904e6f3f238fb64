"""Market reports built from the fact table, the sales feed and the listings feed."""
