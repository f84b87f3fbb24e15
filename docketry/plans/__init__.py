"""End-to-end jobs that combine sources, operators and storage, with logging."""
