"""Column-expression helpers: exact ratios, money formatting, masks, keywords."""
