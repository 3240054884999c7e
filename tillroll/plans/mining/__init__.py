"""Market basket analysis: frequent itemsets, association rules, affinities and the co-purchase graph."""
