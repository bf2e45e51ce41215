"""Shared test utilities: data builders, comparison helpers and a row-by-row reference model."""
