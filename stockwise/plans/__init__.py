"""Business models (inventory, demand, supply, products, availability) and the jobs that run them."""
