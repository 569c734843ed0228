"""Reading tables, decoding landed response pages and fetching pages."""
