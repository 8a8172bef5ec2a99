"""Tests for the corpus operators, using pure Python reference implementations or round trips."""
