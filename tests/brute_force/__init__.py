"""Pure Python reference implementations that compute each job's expected output using independent algorithms."""
