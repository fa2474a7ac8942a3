"""Build scalar expressions as Spark SQL strings.

They compile to the same plans as ``Column`` objects, but need a single Python-to-JVM call
instead of one per operator, and they can also be used in ``spark.sql``.
"""
