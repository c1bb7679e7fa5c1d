"""Row-level expression builders that use only Spark's built-in functions.

Each takes Spark SQL expression strings (including plain column names) and returns one, for use in
``selectExpr``, ``where`` or ``F.expr``. A catalog generates thousands of terms, and a string reaches
the JVM in one call whereas a ``Column`` needs several per term. Values are always embedded in an
expression through :func:`tallywire.functions.sql.literal`.
"""
