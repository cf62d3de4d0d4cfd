"""Models trained on vehicle readings."""
