"""DataFrame-to-DataFrame operators over the base tables and landed polls."""
