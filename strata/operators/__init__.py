"""DataFrame -> DataFrame logic: conforming, enrichment, marts, quality, lineage, analytics."""
