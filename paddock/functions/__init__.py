"""Column expressions shared by the jobs (all built-in Spark functions except
the Unicode folding helper, which is an Arrow-batched pandas UDF)."""
