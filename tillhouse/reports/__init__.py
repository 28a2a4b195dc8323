"""Reports on periods, stores, products, customers and orders, computed without approximation."""
