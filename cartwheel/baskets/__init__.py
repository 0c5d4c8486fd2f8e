"""Market basket analysis: cross-sell partners, product families, centrality and category itemsets."""
