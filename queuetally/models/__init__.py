"""Statistical estimates and machine learning models for planning and coaching."""
