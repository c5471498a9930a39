"""Sinks: text lines written by a chosen number of writers."""
