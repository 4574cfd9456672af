"""Scalar functions composed entirely of Spark built-ins.

Each takes and returns SQL expression strings, for use with ``selectExpr``, ``where``, ``F.expr`` or
``spark.sql``. A string reaches the JVM in one call, whereas the same expression built from
``Column`` objects takes several calls per node, adding seconds of planning for a 150-column record.
"""
