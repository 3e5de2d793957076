"""Writers for named tables and for directories of CSV, text and standalone files."""
