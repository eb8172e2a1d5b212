"""Column expressions: numbers, labels, pricing and repeatable draws.

Everything here returns a ``Column`` built from Spark's own functions, so
it runs inside whole-stage code generation with no Python on the hot path.
"""
