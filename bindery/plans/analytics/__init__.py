"""Analytics computed directly from the shop tables: order trends, customer value and hierarchies."""
