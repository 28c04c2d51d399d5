"""Web archives (WARC, ISO 28500) and the metadata and plain-text records derived from them."""
