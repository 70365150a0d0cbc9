"""Column expressions. Everything here returns a ``Column`` built from Spark's own functions,
except :func:`claimflow.functions.md4.md4_hex`, an Arrow-batched pandas UDF."""
