"""Market basket analysis: product pairs, frequent itemsets, product PageRank and near-duplicate invoices."""
