"""Reports on revenue, customers, products, baskets, counter sales and word counts."""
