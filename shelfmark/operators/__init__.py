"""The analyses, as DataFrame -> DataFrame functions."""
