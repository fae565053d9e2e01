"""Readers: raw log lines, delimited exports, light CSV, stores and profiler documents."""
