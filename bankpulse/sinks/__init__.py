"""Writers: headered CSV reports and dimension files, Parquet report tables."""
