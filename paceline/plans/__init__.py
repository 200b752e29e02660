"""Entry points taking (spark, folder): reports over a folder of tables, and jobs."""
