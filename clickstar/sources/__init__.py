"""Readers and writers: exports, raw lines, the event lake and table sinks."""
