"""Continuous loading: report lines arriving as files, applied batch by batch."""
