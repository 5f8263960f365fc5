"""Scalar column expressions for order business rules, all evaluated in the JVM."""
