"""Readers and writers: trip feed layouts, table sets, CSV input and output."""
