"""Customer and demand models trained on cleaned invoice lines."""
