"""Models trained on follow, chat and broadcast data."""
