"""Readers and writers: table folders, schedule files, feed payloads, the position store and the archive."""
