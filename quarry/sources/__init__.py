"""Readers and writers: table folders, raw tracker logs, camera passages, upserts."""
