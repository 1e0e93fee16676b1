"""Where rows come from and go to: Parquet exports, warehouse folders, CSV files, the catalog and JDBC."""
