"""Column expressions for epoch arithmetic, prices, and the JSON and line protocol wire formats."""
