"""Executor-side helpers for reading ZIP and DICOM files, which Spark does not support natively."""
