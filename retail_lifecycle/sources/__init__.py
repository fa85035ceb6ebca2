"""Readers and writers: typed tables, workbooks, and the versioned stage store."""
