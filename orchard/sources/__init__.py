"""Table scans, JSON decoding of stored bodies, and snapshot writers."""
