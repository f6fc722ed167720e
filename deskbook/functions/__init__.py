"""Row-level expression builders. They take and return Spark SQL strings, for `selectExpr`, `where` and `F.expr`."""
