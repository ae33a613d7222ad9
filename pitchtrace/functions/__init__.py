"""Column expressions and vectorised helpers. Nothing here shuffles or starts a job."""
