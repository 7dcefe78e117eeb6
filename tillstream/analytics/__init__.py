"""Reports on shoppers, sessions, products, carts and revenue."""
