"""Analysis of cached showplan XML: operators of any depth, parallelism, scans, key lookups,
implicit conversions and missing-index suggestions."""
