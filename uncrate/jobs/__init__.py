"""Batch jobs that write data: table loads, table maintenance and exports to folders."""
