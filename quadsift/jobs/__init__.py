"""Jobs over a folder of crawl-extract tables: each takes ``(spark, tables_dir)``.

Every job reads the Parquet tables it needs from ``tables_dir`` and returns a
lazy DataFrame (a few also write to an output folder when one is given).
"""
