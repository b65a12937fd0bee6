"""Feature encoding, model families, tuning and scoring, built on standard MLlib stages."""
