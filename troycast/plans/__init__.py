"""Batch jobs.

A job takes a SparkSession and the input directory and returns a DataFrame. Jobs that write also
take ``out_dir``; they run eagerly and return their main table, read back from storage. All other
jobs are lazy, apart from loading small tables such as the catalog or the live models.
"""
