"""Ready-to-run jobs: each reads the stored tables under a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet
dataset per table (``rsvp_records``, ``feed_lines``, ``detail_documents``,
``count_changelog``).
"""
