"""End-to-end jobs. Each public job is a function of ``(spark, tables_dir, **parameters)``
that reads the tables it needs from ``tables_dir`` and returns its result as a DataFrame.
Jobs that also write outputs do so below the shared checkpoint folder (see
``tabwright.session``) and return what they wrote, read back."""
