"""Named jobs and questions. Each public job is a function of ``(spark, data_dir)`` that reads the
tables of ``data_dir`` and returns a DataFrame; the building blocks take DataFrames."""
