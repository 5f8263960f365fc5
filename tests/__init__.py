"""Test suite for the library. See the README for how to run it."""
