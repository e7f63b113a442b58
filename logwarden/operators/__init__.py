"""DataFrame -> DataFrame operators: parsing, enrichment, detection, reports."""
