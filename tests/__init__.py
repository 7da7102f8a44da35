"""Tests for the ebbwatch package."""
