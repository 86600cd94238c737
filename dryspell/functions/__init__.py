"""Column expressions, all evaluated in the JVM.

Arguments are column names or SQL expressions. Functions ending in `_sql` also return SQL strings,
so they can be nested and used inside lambdas.
"""
