"""Readers and writers of the inputs and outputs."""
