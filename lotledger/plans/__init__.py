"""Whole jobs built from the operators: tax reports, price tables, exports and upserts."""
