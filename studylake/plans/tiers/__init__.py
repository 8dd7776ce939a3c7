"""Usage tiers: model training, persistence and reporting."""
