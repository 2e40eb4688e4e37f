"""The order-and-product sales flow built from the operators: raw to bronze,
bronze to silver, silver to gold, and the three in turn."""
