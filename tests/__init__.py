"""Tests for gridlake."""
