"""Market basket analysis: product pairs, frequent itemsets and the co-purchase graph."""
