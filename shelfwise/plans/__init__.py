"""Named jobs. Each public job is a function of ``(spark, data_dir)``: it reads
the tables it needs from ``data_dir`` with their declared schemas and returns
its result as a DataFrame. Jobs that save results write them under
:func:`shelfwise.session.run_folder` and return what was saved."""
