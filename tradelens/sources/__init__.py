"""Readers and writers: platform tables, feed and log lines, snapshots, reports."""
