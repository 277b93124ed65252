"""Statistical models of the crash rating and a classifier for equipment labels."""
