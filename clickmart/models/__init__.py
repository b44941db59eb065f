"""Graph analytics and machine learning models for clickstream data."""
