"""Order history as a Type 2 slowly changing dimension (SCD2), and the queries built on it."""
