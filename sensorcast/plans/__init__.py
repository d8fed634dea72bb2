"""Named jobs over a folder of stored tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the job's result as a DataFrame.  Jobs that also
write (appends, snapshots, published datasets, streams) take their target
folders as arguments in the modules under ``sensorcast.sources`` and
``sensorcast.streaming``; the functions here return what would be written.
"""
