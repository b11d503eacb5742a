"""Extract and land listing records from a crawl plan and a log of fetched search pages."""
