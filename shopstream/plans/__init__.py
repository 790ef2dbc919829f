"""Pipelines: each module builds the outputs of one domain's stream jobs.

Every query function takes ``(spark, tables_dir)``, reads the raw record
tables it needs and returns one DataFrame; the ``run_*`` functions write the
same outputs to topic folders.
"""
