"""Scalar helpers that build Spark SQL expression strings.

Each function takes SQL expressions and returns one. The complete expression is sent to the JVM in a
single call, which keeps query planning fast when it is repeated for every feature.
"""
