"""Scalar expression helpers, plus query plan utilities in ``planning``.

The scalar helpers take and return Spark SQL expression strings, so they are composable, run entirely
in the JVM and can be used in user-defined rules.
"""
