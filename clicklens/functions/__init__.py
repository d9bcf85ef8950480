"""Column-level helpers made of Spark built-in expressions, so they stay
inside whole-stage code generation. The only Python-evaluated helper is the
HTML entity decoder in ``text``, an Arrow-batched pandas function."""
