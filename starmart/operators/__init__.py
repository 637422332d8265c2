"""General-purpose DataFrame operators that stay exact and parallel under data skew."""
