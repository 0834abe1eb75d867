"""Models trained on the feature table and on the cell-day panel."""
