"""Preparation of training text: quality, language, duplicates, leaks, mixing,
sharding, personal data, toxicity, token counts and chat formatting."""
