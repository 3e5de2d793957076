"""Readers for directory trees, DICOM headers, zipped text, zipped CSV and synthetic transactions."""
