"""Operators that turn loaded documents into a training corpus.

Each operator is a module of DataFrame transformations; ``queries`` applies them to a directory
of tables. All operators follow these conventions:

- Input rows are handled individually, so each duplicate row gets its own result.
- Unused columns pass through. An input column with the same name as an output column is overwritten.
- Results depend on the data and seed, not on row order or partitioning, apart from rounding in scores.
- Intermediate results are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
