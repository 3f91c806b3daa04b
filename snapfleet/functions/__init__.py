"""Column expressions. All use Spark built-ins except gzip, which Spark SQL does not provide."""
