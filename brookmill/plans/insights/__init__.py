"""Gold-layer reports and models over orders, customers and books."""
