"""Machine learning models trained on customer behaviour."""
