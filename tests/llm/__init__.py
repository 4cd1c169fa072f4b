"""Tests for the corpus operators. All texts, pages and vectors built here are synthetic."""
