"""Jobs: DataFrame plans from the crawl-extract tables to each report."""
