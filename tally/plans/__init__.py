"""The analyses as jobs. Each job named after an analysis takes ``(spark, folder)``, reads its
input tables from ``folder`` and returns the result DataFrame; the DataFrame-level transforms it is
made of are exported beside it for reuse."""
