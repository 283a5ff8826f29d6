"""Column expressions that turn raw loan fields into clean values.

Every function returns a ``Column`` built from native Spark expressions, so it stays
inside whole-stage code generation and can be used in ``select``, ``where`` or SQL.
"""
