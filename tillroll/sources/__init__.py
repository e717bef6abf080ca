"""Readers and writers: the table folder, landed CSV files, workbooks, the warehouse."""
