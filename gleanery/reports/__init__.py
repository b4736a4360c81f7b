"""Operational reports on a harvest's crawl, catalog, metadata records and documents."""
