"""Runnable jobs: each takes a session and the folder holding the shop's
tables (``user_docs``, ``product_docs``, ``purchase_docs``, ``api_bodies``,
one Parquet table each) and returns the job's result as a DataFrame, with
the job's documented default parameters."""
